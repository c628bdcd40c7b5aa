"""Streams that consume the lap feed, alone or combined with the weather feed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.concurrency import run_concurrently
from gridcast.jobs.laps import prepare_lap_records
from gridcast.operators.joins import anti_join
from gridcast.plans import lap_feed
from gridcast.racing import DEFAULT_SEASONS, ENTRY_KEY, QUICK_LAP_PERCENT, SESSION_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse


def land_laps(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write each lap to ``landed_laps`` exactly once, regardless of how late it or its duplicates arrive."""
    landing_table = warehouse.table("landed_laps")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Duplicates share a session key, so only the sessions in this batch need to be checked.
        existing_laps = landing_table.read_units(
            materialize_distinct_keys(batch_df, SESSION_KEY), SESSION_KEY
        )
        landing_table.append(anti_join(batch_df.distinct(), existing_laps, ["lap_id"]))

    return start(
        inputs.stream("lap_feed"),
        warehouse.private("landed_laps"),
        process_batch,
        every,
    )


def keep_leaderboard(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each session's lap time rankings in ``leaderboard``.

    New laps incrementally update the stored minimums and counts. The deduplication state tracks only each lap's ID
    and batch ID, so later duplicates are not counted twice and a replayed batch identifies the same laps as new.
    """
    state = warehouse.private("leaderboard")
    dedup_table = state.table("counted_laps")
    leaderboard_table = warehouse.table("leaderboard")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = materialize_distinct_keys(batch_df, SESSION_KEY)
        processed_laps = dedup_table.read_units(sessions, SESSION_KEY).filter(
            F.col("batch_id") < batch_id
        )
        new_laps = anti_join(batch_df.distinct(), processed_laps, ["lap_id"])

        def update_leaderboard() -> None:
            updated = lap_feed.leaderboard(
                leaderboard_table.read_units(sessions, SESSION_KEY), new_laps, batch_id
            )
            leaderboard_table.replace_units(updated, SESSION_KEY, sessions)

        run_concurrently(
            state.spark,
            update_leaderboard,
            partial(
                dedup_table.append, new_laps.withColumn("batch_id", F.lit(batch_id))
            ),
        )

    lap_times = inputs.stream("lap_feed").select(
        "lap_id", *ENTRY_KEY, "lap_time_ms", *lap_feed.SECTORS_MS
    )
    return start(lap_times.filter(F.isnotnull("driver")), state, process_batch, every)


def keep_lap_table(
    inputs: Inputs,
    warehouse: Warehouse,
    every: str | None = None,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> StreamingQuery:
    """Keep the feed's sessions in ``raw_laps`` consistent with a full load of all data received so far.

    A late-arriving faster lap removes laps that no longer meet the quick-lap threshold, a late sample changes the
    weather of stored laps, and either can cause a session to be loaded or deleted. Only sessions loaded by this
    stream are ever deleted: input that yields no loadable laps leaves laps from other sources unchanged.
    """
    state = warehouse.private("raw_laps")
    loaded_sessions_table = state.table("loaded_sessions")

    def update_sessions(
        laps: DataFrame, weather: DataFrame, sessions: DataFrame
    ) -> None:
        valid_laps = lap_feed.storable_laps(
            inputs.table("event_schedule"), laps, weather, seasons, percent
        )
        incoming = materialize(prepare_lap_records(valid_laps), "incoming")
        loaded_sessions_table.append_missing(
            incoming.select(*SESSION_KEY).distinct(), SESSION_KEY
        )
        owned_sessions = materialize_distinct_keys(
            loaded_sessions_table.read_units(sessions, SESSION_KEY), SESSION_KEY
        )
        warehouse.table("raw_laps").replace_units(incoming, SESSION_KEY, owned_sessions)

    return _start_session_update_stream(inputs, state, update_sessions, every)


def keep_lap_weather(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each lap's matching weather sample in ``lap_weather``, regardless of arrival order."""

    def update_sessions(
        laps: DataFrame, weather: DataFrame, sessions: DataFrame
    ) -> None:
        warehouse.table("lap_weather").replace_units(
            lap_feed.lap_weather(laps, weather), SESSION_KEY, sessions
        )

    return _start_session_update_stream(
        inputs, warehouse.private("lap_weather"), update_sessions, every
    )


def _start_session_update_stream(
    inputs: Inputs,
    state: Warehouse,
    update_sessions: Callable[[DataFrame, DataFrame, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Ingest both feeds and call ``update_sessions`` with all laps, samples and keys of the affected sessions.

    The feeds are unioned into one stream, so they share a checkpoint and each table has a single writer.
    The downstream plans deduplicate, so rows are appended as they arrive and replaying a batch is safe.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sessions = materialize_distinct_keys(batch_df, SESSION_KEY)

        def append_and_read(table_name: str, id_col: str) -> DataFrame:
            landing_table = state.table(table_name)
            landing_table.append(batch_df.filter(F.isnotnull(id_col)))
            return landing_table.read_units(sessions, SESSION_KEY)

        tasks = partial(append_and_read, "landed_laps", "lap_id"), partial(
            append_and_read, "landed_weather", "sample_id"
        )
        update_sessions(*run_concurrently(state.spark, *tasks), sessions)

    combined_stream = inputs.stream("lap_feed").unionByName(
        inputs.stream("weather_feed"), allowMissingColumns=True
    )
    return start(combined_stream, state, process_batch, every)
