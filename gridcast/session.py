"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs rerun the same plans; the default codegen cache (100 classes) barely fits one plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def builder(app_name: str = "gridcast") -> SparkSession.Builder:
    """A builder with the recommended settings. Master, memory and ``spark.checkpoint.dir`` are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
