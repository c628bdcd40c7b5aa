"""Scratch tables that hold only ids and hashes."""

from pyspark.sql import DataFrame

from gridcast.scratch import materialize


def repartition_by_cores(df: DataFrame) -> DataFrame:
    """Repartition a narrow DataFrame evenly into one partition per core before writing.

    The session's shuffle partition count is tuned for text data. Writing a key table from that many tasks produces
    many small files, which cost more to create and open than the rows cost to shuffle.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize_key_table(df: DataFrame, label: str) -> DataFrame:
    return materialize(repartition_by_cores(df), label)
