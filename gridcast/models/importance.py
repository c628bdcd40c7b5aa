"""Gain-based and permutation feature importance."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.models.ensembles import RankModel, with_feature_vector
from gridcast.operators.groups import top_n_per_group
from gridcast.operators.permutation import permute_cyclically
from gridcast.operators.reshape import from_records
from gridcast.racing import FEATURE_KEY


def gain_importances(spark: SparkSession, models: Mapping[str, RankModel]) -> DataFrame:
    """Return each feature's share of a model's total split gain. Importances sum to 1 per model."""
    records = [
        (name, feature, float(importance))
        for name, model in models.items()
        if model.regressor is not None
        for feature, importance in zip(
            model.features, model.regressor.featureImportances.toArray()
        )
    ]
    return from_records(
        spark, records, "model_name string, feature string, importance double"
    )


def top_features(importances_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each model's ``n`` most important features, with their rank in ``place``."""
    top_df = top_n_per_group(
        importances_df, ["model_name"], [F.desc("importance"), "feature"], n, "place"
    )
    return top_df.select("model_name", "place", "feature", "importance")


def permutation_importance(
    model: RankModel, test_df: DataFrame, seed: int = 1
) -> DataFrame:
    """Compute the model's MAE on the test set before and after permuting each feature.

    Each row is scored once per feature, with that feature's value taken from another row. It is also scored once
    unchanged, under a null feature name, to provide the baseline.
    """
    if model.regressor is None:
        schema = "feature string, test_rows bigint, base_mae double, shuffled_mae double, mae_increase double"
        return from_records(test_df.sparkSession, [], schema)

    df = with_feature_vector(test_df, model.features).select(
        *FEATURE_KEY, "target", vector_to_array("features").alias("own")
    )
    exploded_features = F.posexplode(F.lit([*model.features, None])).alias(
        "index", "feature"
    )
    trials_df = permute_cyclically(df, FEATURE_KEY, "own", seed).select(
        "target", "own", "borrowed", exploded_features
    )
    index = F.col("index")
    permuted = F.transform(
        "own",
        lambda value, i: F.when(i == index, F.get("borrowed", index)).otherwise(value),
    )
    errors_df = (
        model.regressor.transform(
            trials_df.withColumn("features", array_to_vector(permuted))
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("shuffled_mae"),
        )
    )
    base_mae = F.max(F.when(F.isnull("feature"), F.col("shuffled_mae"))).over(
        Window.partitionBy("test_rows")
    )
    return (
        errors_df.select(
            "feature", "test_rows", base_mae.alias("base_mae"), "shuffled_mae"
        )
        .filter(F.isnotnull("feature"))
        .withColumn("mae_increase", F.col("shuffled_mae") - F.col("base_mae"))
    )
