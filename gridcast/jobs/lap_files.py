"""Jobs that load landed lap files and quarantine corrupt ones for refetching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.jobs.features import refresh_series
from gridcast.plans import backfill, lap_files
from gridcast.plans.lap_feed import LOADED
from gridcast.plans.lap_files import FILE_SESSION_KEY
from gridcast.racing import DEFAULT_SEASONS, QUICK_LAP_PERCENT, SERIES_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.warehouse import FILE, Warehouse


def load_lap_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``file_laps`` with the laps of valid sessions, and return the status of every file.

    Malformed lines are written to ``quarantined_lines`` with their source file and raw text, and all files of corrupt
    sessions to ``quarantined_files``.
    """
    lines = materialize(lap_files.parse_lines(files), "lines")
    file_statuses = lap_files.classify_files(lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("file_laps").replace(
            lap_files.select_valid_laps(lines, file_statuses)
        ),
        lambda: warehouse.table("quarantined_lines").replace(
            lap_files.select_bad_lines(lines)
        ),
        lambda: warehouse.table("quarantined_files").replace(
            lap_files.get_quarantined_files(file_statuses)
        ),
    )
    return lap_files.mark_withheld_files(file_statuses)


def quarantine_lap_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate the files without loading them, overwrite ``quarantined_files``, and return the status of every file."""
    file_statuses = materialize(
        lap_files.classify_files(lap_files.parse_lines(files)), "verdicts"
    )
    warehouse.table("quarantined_files").replace(
        lap_files.get_quarantined_files(file_statuses)
    )
    return lap_files.mark_withheld_files(file_statuses)


def backfill_sessions(
    inputs: Inputs,
    warehouse: Warehouse,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Backfill sessions missing from the lap table using the landed files, and refresh the features.

    Existing laps are not modified, and backfilled laps have no weather data. Skipped sessions are recorded with a reason
    in ``skipped_file_sessions``. A rerun appends nothing and completes any interrupted feature refresh. Returns a
    per-weekend summary of all data backfilled from files and the number of feature rows changed by this run.
    """
    file_statuses = load_lap_files(inputs.table("lap_files"), warehouse)
    lap_table = warehouse.table("raw_laps")
    feature_table = warehouse.table("features")
    file_laps = warehouse.table("file_laps").read()
    existing_laps = lap_table.read()
    session_statuses = backfill.classify_sessions(
        file_laps, inputs.table("event_schedule"), existing_laps, seasons, percent
    )
    session_statuses = materialize(session_statuses, "verdicts")
    old_features = materialize(feature_table.read(), "features")

    new_laps = backfill.select_backfill_laps(
        file_laps, session_statuses, percent
    ).withColumn("origin", F.lit(FILE))
    lap_table.append(
        existing_laps.limit(0).unionByName(new_laps, allowMissingColumns=True)
    )
    load_statuses = lap_files.summarize_sessions(file_statuses, file_laps).replace(
        "skipped", "damaged", "status"
    )
    all_statuses = session_statuses.select(*FILE_SESSION_KEY, "status").union(
        load_statuses.select(*FILE_SESSION_KEY, "status")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("skipped_file_sessions").replace(
            all_statuses.filter(F.col("status") != LOADED)
        ),
        lambda: refresh_series(
            inputs,
            warehouse,
            materialize_distinct_keys(
                lap_table.read().filter(F.col("origin") == FILE), SERIES_KEY
            ),
        ),
    )
    return backfill.summarize_weekend_changes(
        lap_table.read(), F.col("origin") == FILE, old_features, feature_table.read()
    )
