"""Analytical queries over the stored laps: season summaries, teammate comparisons, tyre pace and coverage."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import insights, teammates
from gridcast.sources.inputs import Inputs


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize qualifying per driver and season: poles, mean rank, median gap to pole and record against teammates."""
    return insights.driver_season_summary(Inputs(spark, data_dir).table("raw_laps"))


def practice_qualifying_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each practice or sprint session type predicts the qualifying order in each series."""
    return insights.compute_practice_qualifying_agreement(
        Inputs(spark, data_dir).table("raw_laps")
    )


def tyre_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean lap time loss and degradation rate of each tyre compound in practice sessions."""
    return insights.compute_tyre_pace(
        *Inputs(spark, data_dir).tables("raw_laps", "track_types")
    )


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time quantiles per event and session type."""
    return insights.compute_lap_time_quantiles(
        Inputs(spark, data_dir).table("raw_laps")
    )


def approx_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct driver and entry counts per season and track type, with subtotals."""
    return insights.estimate_participation(
        *Inputs(spark, data_dir).tables("raw_laps", "track_types")
    )


def driver_pace_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each driver's qualifying pace, controlling for car performance."""
    return teammates.compute_driver_pace_ratings(
        Inputs(spark, data_dir).table("raw_laps")
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, within which drivers are comparable."""
    return teammates.teammate_components(Inputs(spark, data_dir).table("raw_laps"))
