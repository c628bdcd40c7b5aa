"""Queries for session pace and weekend conditions."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import pace, weekends
from gridcast.sources.inputs import Inputs


def session_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers in each session by best lap time, with the gap to the leader."""
    return pace.compute_session_ranking(Inputs(spark, data_dir).table("raw_laps"))


def teammate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's gap to their team's fastest lap per session."""
    return pace.compute_teammate_gaps(Inputs(spark, data_dir).table("raw_laps"))


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's best sector times into an ideal lap and compare it with the session's best ideal lap."""
    return pace.compute_ideal_laps(Inputs(spark, data_dir).table("raw_laps"))


def weekend_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum speed-trap reading per driver and weekend."""
    return pace.compute_weekend_top_speed(Inputs(spark, data_dir).table("raw_laps"))


def fastest_lap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's fastest lap per session, with its sector times, tyre and track temperature."""
    return pace.fastest_lap_rows(Inputs(spark, data_dir).table("raw_laps"))


def enriched_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored lap with driver, team, session and weekend aggregates."""
    return pace.enriched_laps(Inputs(spark, data_dir).table("raw_laps"))


def session_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four session metrics to one row per driver and weekend, including debuts."""
    return pace.session_metrics_wide(Inputs(spark, data_dir).table("raw_laps"))


def pole_sitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest qualifier per weekend, with the pole time and winning margin."""
    return pace.pole_sitters(Inputs(spark, data_dir).table("raw_laps"))


def weekend_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekend's format, rain flag, and track temperature in the last session before qualifying."""
    return weekends.compute_weekend_conditions(
        Inputs(spark, data_dir).table("raw_laps")
    )


def track_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekend's track type as a name and as one-hot encoded columns."""
    return weekends.compute_track_type_flags(
        *Inputs(spark, data_dir).tables("raw_laps", "track_types")
    )
