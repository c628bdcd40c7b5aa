"""Column expression helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from gridcast.llm.arrays import slice_by_size, text_sizes

SLICE_BYTES = 1 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_sortable_columns(schema: StructType, prefix: str = "") -> list[str]:
    """Return quoted references to the schema's string and numeric columns, for use as sort tie-breakers."""
    sortable_names = [
        field.name
        for field in schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return [f"{prefix}`{name.replace('`', '``')}`" for name in sortable_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns with the same names and keeping the rest."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices containing about ``SLICE_BYTES`` of text.

    Memory use is bounded by the slice size or the longest text, regardless of the session's Arrow batch size.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            text_arrays = [
                array
                for array in arrays
                if array.type in (pa.string(), pa.large_string())
            ]
            for chunk in slice_by_size(sum(map(text_sizes, text_arrays)), SLICE_BYTES):
                yield func(*(array[chunk] for array in arrays))

    # Mark the UDF nondeterministic, or the optimizer duplicates it in every filter and projection that uses its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        F.struct(*columns)
    )
