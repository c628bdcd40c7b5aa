"""Historical driver and team feature queries: points momentum and past qualifying results."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import form, momentum, weekends
from gridcast.sources.inputs import Inputs


def weekend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each season's weekends chronologically, with no gaps for cancelled rounds."""
    return weekends.build_weekend_calendar(Inputs(spark, data_dir).table("raw_laps"))


def driver_round_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative driver standings to points per round, with a three-round rolling sum."""
    return momentum.compute_round_points(
        Inputs(spark, data_dir).table("driver_standings"), "driver"
    )


def team_round_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative team standings to points per round, with a three-round rolling sum."""
    return momentum.compute_round_points(
        Inputs(spark, data_dir).table("constructor_standings"), "team_slug"
    )


def driver_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each driver scored in the three rounds before each weekend."""
    return momentum.compute_driver_momentum(
        *Inputs(spark, data_dir).tables("raw_laps", "driver_standings")
    )


def team_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each team scored in the three rounds before each weekend."""
    return momentum.compute_team_momentum(
        *Inputs(spark, data_dir).tables(
            "raw_laps", "constructor_standings", "team_slugs"
        )
    )


def driver_momentum_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest momentum before each weekend, using an as-of join to handle missing rounds."""
    return momentum.compute_driver_momentum_asof(
        *Inputs(spark, data_dir).tables("raw_laps", "driver_standings")
    )


def team_momentum_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest momentum before each weekend, using an as-of join to handle missing rounds."""
    tables = Inputs(spark, data_dir).tables(
        "raw_laps", "constructor_standings", "team_slugs"
    )
    return momentum.compute_team_momentum_asof(*tables)


def qualifying_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying entry with the driver's mean rank over their previous three entries, across seasons."""
    return form.compute_qualifying_form(Inputs(spark, data_dir).table("raw_laps"))


def last_year_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's qualifying rank and gap to pole at the same event in the previous season."""
    return form.get_last_year_qualifying(Inputs(spark, data_dir).table("raw_laps"))
