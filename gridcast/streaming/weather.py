"""Streaming aggregation of weather samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.values import flag, nan_to_null
from gridcast.racing import SESSION_KEY
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse


def aggregate_weather_windows(
    samples: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Deduplicate samples, then aggregate track temperature, wind and rain per session and tumbling window."""
    return (
        samples.dropDuplicates(["sample_id"])
        .groupBy(*SESSION_KEY, F.window("sample_time", window_duration))
        .agg(
            F.count("*").alias("samples"),
            F.avg(nan_to_null("track_temp")).alias("avg_track_temp"),
            F.max(nan_to_null("wind_speed")).alias("max_wind_speed"),
            F.max(flag(F.col("rainfall"))).alias("rain_flag"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )


def keep_weather_windows(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weather_windows``. Each window is written whenever it changes, without waiting for it to close.

    Samples are appended as they arrive, and the windows of each affected session are recomputed from its few dozen
    samples. Replaying a batch only adds duplicates, which the aggregation drops.
    """
    state = warehouse.private("weather_windows")
    landing_table = state.table("landed_weather")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sessions = materialize_distinct_keys(batch_df, SESSION_KEY)
        landing_table.append(batch_df)
        windows = aggregate_weather_windows(
            landing_table.read_units(sessions, SESSION_KEY)
        )
        warehouse.table("weather_windows").replace_units(windows, SESSION_KEY, sessions)

    return start(inputs.stream("weather_feed"), state, process_batch, every)
