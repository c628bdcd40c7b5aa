"""Window operations over an entity's ordered history of results.

No skew handling is needed: an entity has one row per event it took part in, so its history is bounded by
the calendar, regardless of the number of competitors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def dense_period_rank(keys: Sequence[str], period_col: str) -> Column:
    """Return the 1-based dense rank of a row's period within its group."""
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(period_col))


def diff_running_total(total_col: str, window: WindowSpec) -> Column:
    """Return the difference from the previous running total, or the total itself on the first row or after a null."""
    return F.coalesce(
        F.col(total_col) - F.lag(total_col).over(window), F.col(total_col)
    )


def rolling(
    aggregate: Column, window: WindowSpec, window_size: int, lag: int = 0
) -> Column:
    """Aggregate over up to ``window_size`` rows, ending ``lag`` rows before the current row."""
    return aggregate.over(window.rowsBetween(1 - window_size - lag, -lag))


def lagged_period_aggregate(
    aggregate: Column, keys: Sequence[str], period_col: str, periods_ago: int = 0
) -> Column:
    """Aggregate the group's rows from exactly ``periods_ago`` periods earlier; null if that period is missing."""
    return aggregate.over(
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rangeBetween(-periods_ago, -periods_ago)
    )


def asof_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add the value columns of the latest history row whose period is strictly earlier.

    Both sides are unioned and sorted once, which avoids joining each row to its entire history.
    """
    value_cols = [name for name in history.columns if name not in (*keys, period_col)]
    history_structs = history.select(
        *keys, period_col, F.struct(*value_cols).alias("_known")
    )
    window = Window.partitionBy(*keys).orderBy(period_col, F.isnotnull("_known"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.unionByName(history_structs, allowMissingColumns=True)
        .withColumn(
            "_latest", F.last("_known", ignorenulls=True).over(cumulative_window)
        )
        .filter(F.isnull("_known"))
        .select(*df.columns, "_latest.*")
    )
