"""Tuning settings, read from the Spark session so they can be overridden with ``--conf``.

Only the number of training partitions affects results. Defaults for storage layouts and models are independent of
cluster size.
"""

import math

from pyspark.sql import SparkSession

MAX_BROADCAST_UNITS = "spark.gridcast.maxBroadcastUnits"
MAX_GROUP_ROWS = "spark.gridcast.maxGroupRows"
TABLE_SHARDS = "spark.gridcast.tableShards"
TRAINING_PARTITIONS = "spark.gridcast.trainingPartitions"
TRAINING_PARTITION_ROWS = "spark.gridcast.trainingPartitionRows"


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of session, round or series keys to broadcast to avoid shuffling a stored table.

    The default is about 20 MB of session keys.
    """
    return int(spark.conf.get(MAX_BROADCAST_UNITS, "100000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of input rows per group (session, weekend or series) to process in a single task.

    The default is roughly the number of laps in a typical shuffle partition.
    """
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def table_shard_count(spark: SparkSession) -> int:
    """Return the number of series shards per table. As the series count grows, increase it and compact the table."""
    return int(spark.conf.get(TABLE_SHARDS, "2"))


def training_partitions(spark: SparkSession, rows: int = 0) -> int:
    """Return the partition count for fitting an MLlib tree model: the configured minimum, or more if ``rows`` is large.

    A 150-tree forest uses nearly 1 KB per row, so the default keeps each task at about 100 MB.
    MLlib samples per partition, so the partition count affects the fitted model, just as the seed does.
    """
    required_partitions = math.ceil(
        rows / int(spark.conf.get(TRAINING_PARTITION_ROWS, "131072"))
    )
    return max(int(spark.conf.get(TRAINING_PARTITIONS, "4")), required_partitions)


def compute_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy steps on small inputs, which AQE would coalesce into one partition."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
