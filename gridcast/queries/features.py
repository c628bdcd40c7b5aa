"""Queries that build and profile the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import end_to_end
from gridcast.jobs.features import import_history, refresh_features
from gridcast.plans import features, matrix, pre_qualifying
from gridcast.racing import DEFAULT_HOLDOUT
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table, one row per driver and weekend, from stored laps, standings and lookups."""
    return features.feature_table(features.FeatureSources.read(Inputs(spark, data_dir)))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the feature table to spot-check a new build."""
    return features.preview_features(feature_table(spark, data_dir))


def feature_table_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, keeping incomplete rows (debuts and weekends before qualifying) with their nulls."""
    return features.feature_table(
        features.FeatureSources.read(Inputs(spark, data_dir)), keep_incomplete=True
    )


def dropped_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver weekends dropped from the feature table, with the reason for each."""
    return features.find_dropped_feature_rows(Inputs(spark, data_dir).table("raw_laps"))


def feeds_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest laps and standings from the raw feeds and build the feature table from them."""
    warehouse = Warehouse.temporary(spark)
    end_to_end.feeds_to_features(Inputs(spark, data_dir), warehouse, run_id="query")
    return warehouse.table("features").read()


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored feature table with new feed data and return the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    import_history(inputs, warehouse)
    refresh_features(inputs, warehouse)
    return warehouse.table("features").read()


def pre_qualifying_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features only from data available before qualifying, so that upcoming weekends can be scored."""
    return pre_qualifying.pre_qualifying_features(
        *Inputs(spark, data_dir).tables("raw_laps", "driver_standings")
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer label encodings that the models use for driver, team and event names."""
    return matrix.build_label_codes(feature_table(spark, data_dir))


def training_matrix(
    spark: SparkSession, data_dir: str, holdout: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """Build the model input: encode names, drop qualifying columns, keep labelled rows and split by season."""
    table = materialize(feature_table(spark, data_dir), "features")
    return matrix.build_training_matrix(table, matrix.build_label_codes(table), holdout)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the qualifying rank in the training seasons."""
    train, _ = matrix.split(training_matrix(spark, data_dir))
    return matrix.compute_target_correlation(train)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values and distribution in the training and holdout seasons."""
    return matrix.profile_features(training_matrix(spark, data_dir))
