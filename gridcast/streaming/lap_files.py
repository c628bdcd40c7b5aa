"""Streaming ingestion of landed lap files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.concurrency import run_concurrently
from gridcast.operators.joins import anti_join
from gridcast.plans import lap_files
from gridcast.plans.lap_files import FILE_SESSION_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse


def keep_file_laps(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load files into ``file_laps`` as they land, and delete a session's laps if any of its files is corrupt.

    ``file_verdicts`` records the status of every file, so a later valid file cannot restore a corrupt session.
    """
    status_table = warehouse.table("file_verdicts")
    laps_table = warehouse.table("file_laps")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lines = materialize(
            lap_files.parse_lines(batch_df).filter(F.isnotnull("session_type")), "lines"
        )
        status_table.append_missing(lap_files.classify_files(lines), ["file_id"])
        sessions = materialize_distinct_keys(lines, FILE_SESSION_KEY)
        file_statuses = status_table.read_units(sessions, FILE_SESSION_KEY)

        def update_laps() -> None:
            batch_file_ids = lines.select("file_id").distinct()
            existing_laps = anti_join(
                laps_table.read_units(sessions, FILE_SESSION_KEY),
                batch_file_ids,
                ["file_id"],
            )
            retained_laps = anti_join(
                existing_laps,
                lap_files.find_damaged_sessions(file_statuses),
                FILE_SESSION_KEY,
            )
            laps_table.replace_units(
                retained_laps.unionByName(
                    lap_files.select_valid_laps(lines, file_statuses)
                ),
                FILE_SESSION_KEY,
                sessions,
            )

        run_concurrently(
            warehouse.spark,
            update_laps,
            lambda: warehouse.table("quarantined_files").append_missing(
                lap_files.get_quarantined_files(file_statuses), ["file_id"]
            ),
            lambda: warehouse.table("quarantined_lines").append_missing(
                lap_files.select_bad_lines(lines), ["file_id"]
            ),
        )

    return start(
        inputs.stream("lap_files"), warehouse.private("file_laps"), process_batch, every
    )
