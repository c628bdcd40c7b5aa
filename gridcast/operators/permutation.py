"""Randomly permute a column's values across all rows of a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import settings


def permute_cyclically(
    df: DataFrame, keys: Sequence[str], value_col: str, seed: int
) -> DataFrame:
    """Add ``borrowed``, the next row's ``value_col`` in a random cyclic order. Values must be non-null.

    Each value is used exactly once. Rows are bucketed by a hash of ``keys``, which must be unique, so buckets are
    evenly sized and task retries are deterministic. Only the first row of each bucket is passed between buckets.
    """
    num_buckets = settings.compute_task_count(df.sparkSession)
    bucketed = df.withColumn("_lot", F.xxhash64(F.lit(seed), *keys)).withColumn(
        "_arc", F.pmod("_lot", F.lit(num_buckets))
    )
    sort_cols = ("_lot", *keys)

    bucket_window = Window.orderBy("_arc")
    next_bucket_heads = (
        bucketed.groupBy("_arc")
        .agg(F.min_by(value_col, F.struct(*sort_cols)).alias("_head"))
        .select(
            "_arc",
            F.coalesce(
                F.lead("_head").over(bucket_window),
                F.first("_head").over(bucket_window),
            ).alias("_next_head"),
        )
    )
    return (
        bucketed.repartition(num_buckets, "_arc")
        .withColumn(
            "borrowed",
            F.lead(value_col).over(Window.partitionBy("_arc").orderBy(*sort_cols)),
        )
        .join(next_bucket_heads, "_arc")
        .select(*df.columns, F.coalesce("borrowed", "_next_head").alias("borrowed"))
    )
