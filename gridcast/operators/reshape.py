"""Helpers for pivoting and unioning DataFrames and for creating them from records."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pivot_column_name(value_col: str, category: str) -> str:
    return f"{value_col}_{category.lower()}"


def pivot_column_names(
    value_cols: Sequence[str], categories: Sequence[str]
) -> list[str]:
    """Return the column names that :func:`pivot_aggregates` produces, in the same order."""
    return [
        pivot_column_name(value_col, category)
        for value_col in value_cols
        for category in categories
    ]


def pivot_aggregates(
    value_cols: Sequence[str], pivot_col: str, categories: Sequence[str]
) -> list[Column]:
    """Build aggregates that pivot a group with at most one row per category into ``<value>_<category>`` columns.

    Every listed category gets its columns whether or not it occurs, so the schema never depends on the
    data. Unlike ``pivot``, this needs a single aggregation and can be combined with other aggregates.
    """
    pivot_expr = F.col(pivot_col)
    is_category = {category: pivot_expr == category for category in categories}
    value_exprs = {value_col: F.col(value_col) for value_col in value_cols}
    return [
        F.max(F.when(is_category[category], value_exprs[value_col])).alias(
            pivot_column_name(value_col, category)
        )
        for value_col in value_cols
        for category in categories
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def from_records(
    spark: SparkSession, records: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from records. Using Arrow embeds them in the plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
