"""Helpers for missing values and 0/1 flags."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(col_name: str) -> Column:
    """Convert NaN to null. Spark sorts NaN above every number and propagates it through averages."""
    return F.expr(f"nanvl(`{col_name}`, NULL)")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column of ``df``."""
    return df.withColumns(
        {
            col_name: nan_to_null(col_name)
            for col_name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def one_hot(col_name: str, categories: Iterable[str], prefix: str) -> dict[str, Column]:
    """One-hot encode a column as ``<prefix>_<category>`` flags. Null and unlisted values encode as all zeros."""
    return {
        f"{prefix}_{category}": flag(F.col(col_name) == category)
        for category in categories
    }
