"""Jobs that load the lap table from the feeds: in full, by session, or by season."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.jobs.progress import ProgressTracker
from gridcast.plans import lap_feed
from gridcast.racing import DEFAULT_SEASONS, QUICK_LAP_PERCENT, SEASON_KEY, SESSION_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import FEED, STORED, Warehouse

FEEDS = ("event_schedule", "lap_feed", "weather_feed")


def read_incoming_laps(
    inputs: Inputs,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Read the feeds as validated rows for the lap table."""
    return prepare_lap_records(
        lap_feed.storable_laps(*inputs.tables(*FEEDS), seasons, percent)
    )


def prepare_lap_records(laps: DataFrame) -> DataFrame:
    """Add the ``origin`` column, and fail on any lap with a null required column or without a positive lap time.

    Validation runs inside the tasks that stage the new files, so it needs no extra pass over the data and fails
    before anything is committed.
    """
    required_cols = ("lap_id", *SESSION_KEY, "round_number", "fresh_tyre")
    is_valid = F.expr(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in required_cols)
    ) & (F.col("lap_time") > 0)
    error_message = F.concat(
        F.lit("Refusing to store an unsound lap: "),
        F.struct(*required_cols, "lap_time").cast("string"),
    )
    lap_time = F.when(is_valid, F.col("lap_time")).otherwise(
        F.raise_error(error_message)
    )
    return laps.withColumns({"lap_time": lap_time, "origin": F.lit(FEED)})


def import_laps(laps: DataFrame, warehouse: Warehouse) -> None:
    """Bootstrap the lap table from historical laps. Imported rows have a null ``lap_id``."""
    warehouse.table("raw_laps").replace(
        laps.withColumns({"lap_id": F.lit(None), "origin": F.lit(STORED)})
    )


def load_laps(
    inputs: Inputs,
    warehouse: Warehouse,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> None:
    """Overwrite the lap table with the feeds' valid sessions, and record the rest in ``skipped_sessions``.

    The existing table is preserved if a new row fails validation or no session is loaded.
    """
    schedule, laps, weather = inputs.tables(*FEEDS)
    feed_sessions = materialize(
        lap_feed.summarize_feed_sessions(laps, weather, seasons), "sessions"
    )

    def write_laps() -> None:
        valid_laps = lap_feed.storable_laps(
            schedule, laps, weather, seasons, percent, feed_sessions
        )
        warehouse.table("raw_laps").replace(
            prepare_lap_records(valid_laps), keep_if_empty=True
        )

    def write_skipped_sessions() -> None:
        warehouse.table("skipped_sessions").replace(
            lap_feed.skipped_sessions(schedule, feed_sessions, seasons, percent)
        )

    run_concurrently(warehouse.spark, write_laps, write_skipped_sessions)


def append_new_sessions(
    inputs: Inputs,
    warehouse: Warehouse,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> None:
    """Append sessions that are not yet in the lap table. Existing files are not modified."""
    incoming = materialize(read_incoming_laps(inputs, seasons, percent), "incoming")
    warehouse.table("raw_laps").append_missing(incoming, SESSION_KEY)


def upsert_sessions(
    inputs: Inputs,
    warehouse: Warehouse,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Insert new sessions and fully replace those with corrected times. Returns the keys of the incoming sessions."""
    return warehouse.table("raw_laps").upsert(
        read_incoming_laps(inputs, seasons, percent), SESSION_KEY
    )


def reload_season(
    inputs: Inputs, warehouse: Warehouse, season: int, percent: int = QUICK_LAP_PERCENT
) -> None:
    """Overwrite one season for every series that has laps in the feeds. Other seasons' files are not modified."""
    warehouse.table("raw_laps").upsert(
        read_incoming_laps(inputs, [season], percent), SEASON_KEY
    )


def load_season(
    inputs: Inputs, warehouse: Warehouse, season: int, percent: int = QUICK_LAP_PERCENT
) -> None:
    """Overwrite an entire season of the lap table with the feeds' laps, unless there are none to load."""
    warehouse.table("raw_laps").replace(
        read_incoming_laps(inputs, [season], percent), season=season, keep_if_empty=True
    )


def load_by_season(
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> None:
    """Load the seasons in ascending order. Rerunning with the same ``run_id`` skips completed seasons."""
    progress = ProgressTracker(warehouse, run_id)
    for season in sorted(seasons):
        progress.run(
            f"season-{season}", partial(load_season, inputs, warehouse, season, percent)
        )
