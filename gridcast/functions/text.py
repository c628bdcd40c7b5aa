"""Labels and number formats for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_label(rank_col: str) -> Column:
    """Format a rank as a position label, such as ``P1`` for rank 1."""
    return F.concat(F.lit("P"), F.col(rank_col).cast("int").cast("string"))


def format_fixed_point(col_name: str, decimals: int) -> Column:
    """Format a number with ``decimals`` decimal places, using half-even rounding."""
    return F.format_string(
        f"%.{decimals}f", F.bround(F.col(col_name).cast("double"), decimals)
    )
