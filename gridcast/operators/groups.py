"""Skew-aware per-group operations (aggregates, ranks, lag and lead).

Nearly all groups are small, and are handled fastest by one shuffle followed by window functions. However, a
window processes an entire group in one task, and a single group may hold a third of the table. Rows are
therefore split by measured group size:

* small groups use :class:`WindowGroupOperations`, which relies on window functions;
* skewed groups use :class:`SkewedGroupOperations`, which computes the same columns from partial aggregates,
  range partitions (slices) and joins, so that no task ever holds an entire group.

Write a transformation once against :class:`GroupOperations`, and :func:`apply_by_group_size` applies it to both.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.operators.joins import null_safe_join, semi_join, anti_join
from gridcast.operators.reshape import from_records
from gridcast.scratch import materialize

# Caps the broadcast list of skewed keys. Any group beyond this limit holds under 1/50,000 of the rows,
# no more than a typical task's share, and window functions give exactly the same result for it.
MAX_CROWDED_GROUPS = 50_000

# Optional row count column that allows ``sized_by`` to be pre-aggregated.
GROUP_ROWS = "group_rows"

_SLICE = "_slice"


class GroupOperations(ABC):
    """Interface for adding columns that depend on other rows in the same group."""

    @abstractmethod
    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Partition the rows so that later steps grouped by ``keys``, or a superset, can share one shuffle."""

    @abstractmethod
    def pin(self, df: DataFrame) -> DataFrame:
        """Ensure that an expensive DataFrame is computed only once, however many group operations follow."""

    @abstractmethod
    def spread(
        self, df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def row_number(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
    ) -> DataFrame:
        """Add a 1-based bigint row number per group, sorted ascending by ``order_by``, which must have no ties."""

    @abstractmethod
    def dense_rank(
        self, df: DataFrame, keys: Sequence[str], value: str, name: str
    ) -> DataFrame:
        """Add a 1-based ascending dense rank per group. Ties share a rank, and null values get a null rank."""

    @abstractmethod
    def neighbours(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
    ) -> DataFrame:
        """Add ``previous_<value>`` and ``next_<value>``: the nearest non-null values before and after each row."""


class WindowGroupOperations(GroupOperations):
    """Window-based implementation for groups that are known to fit in a single task."""

    def gather(self, df, keys):
        return df.repartition(*keys)

    def pin(self, df):
        return df

    def spread(self, df, keys, aggregates):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def row_number(self, df, keys, order_by, name):
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )

    def dense_rank(self, df, keys, value, name):
        rank = F.dense_rank().over(
            Window.partitionBy(*keys).orderBy(F.asc_nulls_last(value))
        )
        return df.withColumn(name, F.when(F.isnotnull(value), rank))

    def neighbours(self, df, keys, order_by, value):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                f"previous_{value}": F.expr(f"lag(`{value}`) IGNORE NULLS").over(
                    window
                ),
                f"next_{value}": F.expr(f"lead(`{value}`) IGNORE NULLS").over(window),
            }
        )


class SkewedGroupOperations(GroupOperations):
    """Equivalent implementation for groups too large for a single task.

    Aggregates are materialized before they are joined back, so that Spark knows their size and can broadcast
    small ones to avoid a shuffle. Ordered operations range-partition the rows into equal-sized slices, run
    within each slice, and then adjust the result using a summary with one row per group and slice.
    """

    _within_slice = WindowGroupOperations()

    def gather(self, df, keys):
        return df

    def pin(self, df):
        return materialize(df, "crowded")

    def spread(self, df, keys, aggregates):
        aggregated = df.groupBy(*keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return null_safe_join(df, materialize(aggregated, "totals"), keys)

    def row_number(self, df, keys, order_by, name):
        sliced = _slice(df, keys, order_by)
        slice_keys = [*keys, _SLICE]
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            sliced.groupBy(*slice_keys)
            .count()
            .select(*slice_keys, F.sum("count").over(preceding_slices).alias("_offset"))
        )
        numbered = null_safe_join(
            self._within_slice.row_number(
                _repartition_by_slice(sliced), slice_keys, order_by, name
            ),
            offsets,
            slice_keys,
        )
        return numbered.withColumn(name, F.col(name) + F.zeroifnull("_offset")).drop(
            _SLICE, "_offset"
        )

    def dense_rank(self, df, keys, value, name):
        distinct_values = df.filter(F.isnotnull(value)).select(*keys, value).distinct()
        ranks = self.row_number(distinct_values, keys, [value], name).withColumn(
            name, F.col(name).cast("int")
        )
        return null_safe_join(df, materialize(ranks, "ranks"), [*keys, value])

    def neighbours(self, df, keys, order_by, value):
        sliced = _slice(df, keys, order_by)
        slice_keys = [*keys, _SLICE]
        sort_key = F.when(F.isnotnull(value), F.struct(*order_by))
        slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
        boundary_values = (
            sliced.groupBy(*slice_keys)
            .agg(
                F.min_by(value, sort_key).alias("_first"),
                F.max_by(value, sort_key).alias("_last"),
            )
            .select(
                *slice_keys,
                F.expr("lag(_last) IGNORE NULLS").over(slice_window).alias("_before"),
                F.expr("lead(_first) IGNORE NULLS").over(slice_window).alias("_after"),
            )
        )
        previous_col = f"previous_{value}"
        next_col = f"next_{value}"
        return (
            null_safe_join(
                self._within_slice.neighbours(
                    _repartition_by_slice(sliced), slice_keys, order_by, value
                ),
                boundary_values,
                slice_keys,
            )
            .withColumns(
                {
                    previous_col: F.coalesce(previous_col, "_before"),
                    next_col: F.coalesce(next_col, "_after"),
                }
            )
            .drop(_SLICE, "_before", "_after")
        )


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
    max_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from small groups and rows from skewed groups (``None`` if there are none).

    Triggers one count job that reads only the key columns. If ``df`` is expensive to compute, pass a cheaper
    DataFrame as ``sized_by``, in which every group is at least as large.
    """
    spark = df.sparkSession
    sizing_df = df if sized_by is None else sized_by
    sizes = sizing_df.groupBy(*keys).agg(
        F.sum(GROUP_ROWS if GROUP_ROWS in sizing_df.columns else F.lit(1)).alias(
            "count"
        )
    )
    oversized = sizes.filter(
        F.col("count") > (max_rows or settings.max_group_rows(spark))
    )
    skewed_groups = (
        oversized.orderBy(F.desc("count")).limit(MAX_CROWDED_GROUPS).collect()
    )
    if not skewed_groups:
        return df, None
    skewed_keys = F.broadcast(from_records(spark, skewed_groups, sizes.schema))
    return anti_join(df, skewed_keys, keys), semi_join(
        df.filter(build_pushdown_filter(skewed_groups, keys[0])), skewed_keys, keys
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to small and skewed groups and union the results. It must treat groups independently."""
    small_df, skewed_df = split_by_group_size(df, keys, sized_by=sized_by)
    result = transform(small_df, WindowGroupOperations())
    return (
        result
        if skewed_df is None
        else result.unionByName(transform(skewed_df, SkewedGroupOperations()))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply :meth:`GroupOperations.row_number` to groups of any size."""
    return apply_by_group_size(
        df,
        keys,
        lambda subset, group_ops: group_ops.row_number(subset, keys, order_by, name),
        sized_by=sized_by,
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    name: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with the row number in column ``name`` if given.

    Spark applies the group limit in each task before the shuffle, so skewed groups need no special handling.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_place", row_number).filter(F.col("_place") <= count)
    return (
        top_rows.withColumnRenamed("_place", name) if name else top_rows.drop("_place")
    )


def repartition_by_row_count(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition ``df`` so that the average partition holds no more rows than the maximum group size.

    A file split decompresses to millions of rows, too many for a step that buffers its input. Triggers one count job.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() / settings.max_group_rows(spark))
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *cols
    )


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add each row's range partition ID. Boundaries are sampled, so materialize to keep IDs stable across reads."""
    partitioned = df.repartitionByRange(
        settings.compute_task_count(df.sparkSession), *keys, *order_by
    )
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices")


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID. A group's rows compress so well that AQE would otherwise coalesce its slices."""
    return sliced.repartitionById(
        settings.compute_task_count(sliced.sparkSession), _SLICE
    )


def build_pushdown_filter(groups: Sequence[Row], key: str) -> Column:
    """Build a predicate on one key that can be pushed down to skip files containing none of the groups."""
    values = {group[key] for group in groups}
    predicate = F.col(key).isin(list(values - {None}))
    return predicate | F.isnull(key) if None in values else predicate
