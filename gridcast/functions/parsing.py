"""Parsers for the number and duration formats used in the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DURATION = r"\APT([0-9]+)M([0-9]+(?:\.[0-9]+)?)S\z"


def millis_to_seconds(col_name: str) -> Column:
    return F.col(col_name) / 1000.0


def is_duration(text: Column) -> Column:
    """Check whether the text is a duration of whole minutes followed by seconds, such as ``PT1M31.204S``."""
    return text.rlike(_DURATION)


def duration_to_seconds(text: Column) -> Column:
    """Convert a duration such as ``PT1M31.204S`` to seconds, returning null for any other format.

    The sum is rounded to the nanosecond, so the result is exactly the same double as the literal ``91.204`` and
    compares equal to the same lap time from another feed.
    """
    minutes, seconds = (
        F.regexp_extract(text, _DURATION, group).try_cast("double") for group in (1, 2)
    )
    return F.round(minutes * 60 + seconds, 9)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``" -12.5 "``. Return null for anything else, including exponents and commas."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast("double"))


def is_malformed_decimal(text: Column) -> Column:
    """Check whether the text fails to parse as a plain decimal. Null and blank count as missing, not malformed."""
    return F.coalesce((F.trim(text) != "") & parse_decimal(text).isNull(), F.lit(False))
