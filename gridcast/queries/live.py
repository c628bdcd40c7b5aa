"""Queries that run a stream over all available input and return the resulting table.

Pass the ``output_dir`` of an earlier call to resume from its checkpoint and process only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridcast.plans.lap_feed import SECTORS_MS, build_lateness_report
from gridcast.plans.lap_files import summarize_sessions
from gridcast.racing import SESSION_KEY
from gridcast.sources.inputs import Inputs
from gridcast.streaming import forecasts, form, lap_files, laps, standings, weather
from gridcast.warehouse import Warehouse


def stream_lap_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each lap exactly once and count total and late-arriving laps per session."""
    warehouse = _run_stream_to_completion(spark, data_dir, output_dir, laps.land_laps)
    return build_lateness_report(warehouse.table("landed_laps").read())


def stream_ingest_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lap table, updated incrementally from the live lap and weather feeds."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, laps.keep_lap_table
    )
    return warehouse.table("raw_laps").read().drop("origin")


def stream_lap_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest lap files as they arrive and report whether each session was loaded or dropped due to a bad file."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, lap_files.keep_file_laps
    )
    return summarize_sessions(
        warehouse.table("file_verdicts").read(), warehouse.table("file_laps").read()
    )


def stream_session_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the live leaderboard for each session: best lap, ideal lap, rank and gap to the leader."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, laps.keep_leaderboard
    )
    return warehouse.table("leaderboard").read().drop(*SECTORS_MS, "batch_id")


def stream_lap_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each streamed lap to a streamed weather sample, regardless of arrival order."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, laps.keep_lap_weather
    )
    return warehouse.table("lap_weather").read().drop(*SESSION_KEY)


def stream_weather_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the live weather feed into ten-minute tumbling windows per session."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, weather.keep_weather_windows
    )
    return warehouse.table("weather_windows").read()


def stream_current_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each championship's latest driver and team standings after applying all retries and amendments."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, standings.keep_current_standings
    )
    return warehouse.table("current_standings").read()


def stream_qualifying_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each driver's current qualifying form from the live lap feed."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, form.keep_current_form
    )
    return warehouse.table("current_form").read()


def stream_pole_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the qualifying order for each recent weekend, updating it as laps arrive."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, forecasts.keep_pole_forecast
    )
    return warehouse.table("pole_forecast").read()


def stream_model_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each external model's accuracy per season after processing all forecasts and corrections."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, output_dir, forecasts.keep_season_scorecard
    )
    return warehouse.table("season_scorecard").read()


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stream: Callable[[Inputs, Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = (
        Warehouse(spark, output_dir) if output_dir else Warehouse.temporary(spark)
    )
    stream(Inputs(spark, data_dir), warehouse).awaitTermination()
    return warehouse
