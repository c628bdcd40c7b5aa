"""Queries that train, evaluate and explain qualifying rank models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.jobs import end_to_end, modelling
from gridcast.models import (
    backtests,
    explanation,
    forecast,
    importance,
    per_series,
    ridge,
)
from gridcast.models.ensembles import (
    TREES,
    TrainingSet,
    build_booster,
    forest,
    build_standard_ensembles,
)
from gridcast.plans.matrix import FEATURES, split
from gridcast.plans.pre_qualifying import build_labelled_features
from gridcast.queries.features import feature_table, training_matrix
from gridcast.racing import DEFAULT_HOLDOUT, FEATURE_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse


def qualifying_backtest(
    spark: SparkSession,
    data_dir: str,
    holdout: int = DEFAULT_HOLDOUT,
    trees: int = TREES,
) -> DataFrame:
    """Train four tree ensembles on earlier seasons and compare their rank and pole accuracy on the holdout season."""
    return backtests.compare_models(
        _materialize_training_matrix(spark, data_dir, holdout),
        build_standard_ensembles(trees),
    )


def top_feature_importances(
    spark: SparkSession, data_dir: str, trees: int = TREES
) -> DataFrame:
    """Return the top ten features by gain importance for each of the four ensembles."""
    train_df, _ = split(_materialize_training_matrix(spark, data_dir))
    models = TrainingSet(train_df, FEATURES).fit_all(build_standard_ensembles(trees))
    return importance.top_features(importance.gain_importances(spark, models))


def feeds_to_pole_picks(
    spark: SparkSession, data_dir: str, trees: int = TREES
) -> DataFrame:
    """Run the end-to-end pipeline on the raw feeds and return each ensemble's pole pick per holdout weekend."""
    warehouse = Warehouse.temporary(spark)
    end_to_end.feeds_to_pole_picks(
        Inputs(spark, data_dir), warehouse, run_id="query", trees=trees
    )
    return warehouse.table("pole_picks").read()


def trained_pole_report(
    spark: SparkSession,
    data_dir: str,
    holdout: int = DEFAULT_HOLDOUT,
    trees: int = TREES,
) -> DataFrame:
    """Train the ensembles on the stored tables and report predicted and actual pole sitters per holdout weekend."""
    warehouse = Warehouse.temporary(spark)
    modelling.train_and_report(Inputs(spark, data_dir), warehouse, holdout, trees)
    return warehouse.table("pole_report").read()


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict qualifying ranks for the holdout season with a random forest."""
    return backtests.predicted_grids(
        _materialize_training_matrix(spark, data_dir), forest()
    )


def boosted_predictions(
    spark: SparkSession, data_dir: str, trees: int = TREES
) -> DataFrame:
    """Predict qualifying ranks for the holdout season with gradient-boosted trees."""
    return backtests.predicted_grids(
        _materialize_training_matrix(spark, data_dir), build_booster(trees)
    )


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict qualifying ranks for the holdout season with ridge regression."""
    return ridge.ridge_predictions(_materialize_training_matrix(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the newer seasons with a saved and reloaded random forest, and join its predictions from before saving."""
    warehouse = Warehouse.temporary(spark)
    features = materialize(feature_table(spark, data_dir), "features")
    fitted_models = modelling.train_models(features, warehouse, {"forest": forest()})
    modelling.score_features(features, warehouse)
    pre_save_df = modelling.predict(fitted_models, features).select(
        *FEATURE_KEY, F.col("prediction").alias("prediction_before_saving")
    )
    post_load_df = (
        warehouse.table("predictions").read().withColumnRenamed("true_rank", "target")
    )
    return post_load_df.select(*FEATURE_KEY, "target", "prediction").join(
        pre_save_df, list(FEATURE_KEY)
    )


def upcoming_pole_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the qualifying order from practice alone, including debut drivers and weekends in progress."""
    laps, standings = Inputs(spark, data_dir).tables("raw_laps", "driver_standings")
    labelled_df = materialize(build_labelled_features(laps, standings), "features")
    return forecast.forecast(
        forecast.fit_forecaster(labelled_df, forest()), labelled_df
    )


def pole_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pole probability, estimated before qualifying, with the actual outcome."""
    warehouse = Warehouse.temporary(spark)
    modelling.estimate_pole_probabilities(Inputs(spark, data_dir), warehouse)
    return warehouse.table("pole_chances").read()


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest using each season in turn as the holdout."""
    return backtests.walk_forward(
        _materialize_training_matrix(spark, data_dir), forest()
    )


def per_series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a separate random forest for each series."""
    return per_series.per_series_backtest(_materialize_training_matrix(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune forest depth and tree count on a validation season, then evaluate the best settings once on the holdout."""
    return backtests.tune_forest(_materialize_training_matrix(spark, data_dir))


def boosting_error_curve(
    spark: SparkSession, data_dir: str, trees: int = TREES
) -> DataFrame:
    """Compute training and holdout error per boosting iteration to diagnose underfitting or overfitting."""
    return backtests.boosting_error_curve(
        _materialize_training_matrix(spark, data_dir), build_booster(trees)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the random forest's holdout error when each feature is permuted."""
    train_df, test_df = split(_materialize_training_matrix(spark, data_dir))
    return importance.permutation_importance(
        TrainingSet(train_df, FEATURES).fit(forest()), test_df
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the random forest's holdout predictions into per-feature contributions."""
    train_df, test_df = split(_materialize_training_matrix(spark, data_dir))
    return explanation.explain_predictions(
        TrainingSet(train_df, FEATURES).fit(forest()), test_df
    )


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the forest's holdout accuracy depends on features that may be unavailable before qualifying."""
    return backtests.check_leakage(
        _materialize_training_matrix(spark, data_dir), forest()
    )


def baseline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three heuristic baselines on the holdout: recent form, first practice and last year's result."""
    return backtests.baseline_scorecard(feature_table(spark, data_dir))


def _materialize_training_matrix(
    spark: SparkSession, data_dir: str, holdout: int = DEFAULT_HOLDOUT
) -> DataFrame:
    return materialize(training_matrix(spark, data_dir, holdout), "matrix")
