"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. Null keys match each other.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits a hot key
    across tasks, which it can do only if both sides of the join come directly from a shuffle. A regular
    join on an aggregate's grouping keys reuses its partitioning and so cannot be split; a
    null-safe join always shuffles both sides.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``lookup_df``."""
    return null_safe_join(df, lookup_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``lookup_df``."""
    return null_safe_join(df, lookup_df.select(*keys), keys, "left_anti")


def join_previous_period(
    df: DataFrame, history: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Join each row to the previous period's history. A missing period yields nulls rather than older values."""
    return null_safe_join(
        df, history.withColumn(period_col, F.col(period_col) + 1), [*keys, period_col]
    )
