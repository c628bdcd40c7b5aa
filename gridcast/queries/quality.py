"""Data quality checks for issues in the stored tables that would silently distort the features."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import quality
from gridcast.sources.inputs import Inputs

_STANDINGS = ("driver_standings", "constructor_standings")


def validate_raw_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored weekend has non-null drivers, one team per entry, one round and no duplicate rows."""
    return quality.validate_laps(Inputs(spark, data_dir).table("raw_laps"))


def validate_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored standings with duplicate keys, missing values or decreasing cumulative points."""
    return quality.validate_standings(*Inputs(spark, data_dir).tables(*_STANDINGS))


def unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event and team names that are missing from the lookup tables and so get no track flag or team points."""
    return quality.find_unmapped_names(
        *Inputs(spark, data_dir).tables("raw_laps", "track_types", "team_slugs")
    )


def round_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekends where a round missing from one table leaks points from the same or a later round."""
    return quality.check_round_alignment(
        *Inputs(spark, data_dir).tables("raw_laps", *_STANDINGS)
    )
