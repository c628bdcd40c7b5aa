"""Pre-qualifying pole probabilities for each driver, which show how confident a pole prediction is."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.models.ensembles import TREES, forest
from gridcast.models.forecast import fit_forecaster
from gridcast.operators.joins import null_safe_join
from gridcast.racing import DEFAULT_HOLDOUT, DRIVER_WEEKEND_KEY, WEEKEND_KEY
from gridcast.scratch import materialize

# Keep every driver's score above zero so that log loss stays finite after an upset.
MIN_STRENGTH = 1e-4


def pole_forest(trees: int = TREES) -> Estimator:
    """Build a random forest for a rare outcome, with feature subsampling and leaves large enough for stable rates."""
    return forest(trees, depth=6).setParams(
        featureSubsetStrategy="onethird", minInstancesPerNode=10
    )


def predict_pole_probabilities(
    labelled_df: DataFrame, estimator: Estimator, first_season: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """Predict ``pole_probability`` for pre-qualifying rows from ``first_season`` on, with ``on_pole`` where known.

    A regressor trained on earlier seasons estimates each driver's pole rate. The rates are then normalized to sum
    to 1 within each weekend.
    """
    outcomes_df = labelled_df.withColumn(
        "target", (F.col("target") == 1).cast("double")
    )
    model = fit_forecaster(outcomes_df, estimator, first_season)
    scored_df = model.predict(
        outcomes_df.filter(F.col("season") >= first_season)
    ).select(
        *DRIVER_WEEKEND_KEY,
        "upcoming",
        F.col("target").cast("int").alias("on_pole"),
        F.greatest("prediction", F.lit(MIN_STRENGTH)).alias("strength"),
    )
    scored_df = materialize(scored_df, "strengths")
    joined_df = null_safe_join(
        scored_df,
        scored_df.groupBy(*WEEKEND_KEY).agg(F.sum("strength").alias("field")),
        WEEKEND_KEY,
    )
    return joined_df.withColumn(
        "pole_probability", F.col("strength") / F.col("field")
    ).drop("strength", "field")


def mean_log_loss(probabilities_df: DataFrame) -> DataFrame:
    """Compute the mean log loss of the model and of a uniform baseline over weekends that have a pole sitter."""
    on_pole = F.col("on_pole") == 1
    weekends_df = probabilities_df.groupBy(*WEEKEND_KEY).agg(
        F.sum(F.when(on_pole, F.col("pole_probability"))).alias("chance"),
        (F.count_if(on_pole) / F.count("*")).alias("equal_chance"),
    )
    return weekends_df.filter(F.isnotnull("chance")).agg(
        F.count("*").alias("weekends"),
        F.avg(-F.log("chance")).alias("loss"),
        F.avg(-F.log("equal_chance")).alias("equal_chances_loss"),
    )
