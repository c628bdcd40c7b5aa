"""Check that streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

from functools import partial
from pathlib import Path

import pytest

from gridcast.jobs.laps import import_laps
from gridcast.models.forecast import forecast
from gridcast.models.registry import ModelBundle
from gridcast.plans.pre_qualifying import build_labelled_features
from gridcast.queries import ingest_sql, live, live_sql
from gridcast.queries.shared_sql import SESSION_KEY as SESSION_KEYS
from gridcast.sources.inputs import Inputs
from gridcast.streaming import forecasts
from gridcast.streaming.laps import keep_lap_table
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse
from tests import odd_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    to_tuples,
)

# Each case is (query, streaming source tables, reference SQL).
STREAM_CASES = [
    (live.stream_lap_landing, ["lap_feed"], live_sql.LAP_LANDING),
    (live.stream_ingest_laps, ["lap_feed", "weather_feed"], ingest_sql.INGEST_LAPS),
    (live.stream_lap_weather, ["lap_feed", "weather_feed"], ingest_sql.LAP_WEATHER),
    (live.stream_session_leaderboard, ["lap_feed"], live_sql.SESSION_LEADERBOARD),
    (live.stream_lap_files, ["lap_files"], live_sql.FILE_SESSIONS),
    (live.stream_weather_windows, ["weather_feed"], live_sql.WEATHER_WINDOWS),
    (live.stream_current_standings, ["standings_feed"], live_sql.CURRENT_STANDINGS),
    (live.stream_qualifying_form, ["lap_feed"], live_sql.CURRENT_FORM),
    (live.stream_model_scorecard, ["model_scores"], live_sql.SEASON_SCORECARD),
]
parametrize_streams = pytest.mark.parametrize(
    ("query", "feeds", "sql"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)


def deliver_shuffled_with_replay(
    tables, feeds, base_dir, run_stream, is_history=lambda row: False
):
    """Deliver feeds out of order in two batches, replaying the second to simulate a crash between merge and commit."""
    first_batch, second_batch = dict(tables), {}
    for name in feeds:
        streamed = [row for row in tables[name] if not is_history(row)]
        first_batch[name], second_batch[name] = [
            *filter(is_history, tables[name]),
            *streamed[::2],
        ], streamed[1::2]

    input_dir = str(base_dir / "inputs")
    output_dir = str(base_dir / "warehouse")
    for part, batch in enumerate((first_batch, second_batch)):
        odd_tables.write(input_dir, batch, part)
        run_stream(input_dir, output_dir)
    (commits_dir,) = Path(output_dir).glob("state/*/checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    return run_stream(input_dir, output_dir)


@parametrize_streams
def test_stream_matches_sql_on_sample_data(
    spark, data_dir, side_by_side, query, feeds, sql
):
    side_by_side(
        lambda query, feeds, sql: assert_matches_sql(
            query(spark, data_dir), data_dir, sql
        )
    )


@parametrize_streams
def test_stream_matches_sql_after_late_data_restarts_and_batch_replay(
    spark, odd_rows, odd_dir, tmp_path, side_by_side, query, feeds, sql
):
    def check(query, feeds, sql):
        result = deliver_shuffled_with_replay(
            odd_rows, feeds, tmp_path / query.__name__, partial(query, spark)
        )
        assert_matches_sql(result, odd_dir, sql)
        assert not list(
            (tmp_path / query.__name__).glob("warehouse/state/*/checkpoint/state")
        )

    side_by_side(check)


def test_streaming_forecast_matches_batch_forecast_from_same_model(
    spark, odd_rows, odd_dir, tmp_path, warehouse
):
    def run_stream(input_dir, output_dir):
        forecasts.keep_pole_forecast(
            Inputs(spark, input_dir), Warehouse(spark, output_dir), trees=10
        ).awaitTermination()

    deliver_shuffled_with_replay(
        odd_rows,
        ["raw_laps"],
        tmp_path,
        run_stream,
        is_history=lambda lap: lap["season"] < 2025,
    )
    versions = warehouse.models(forecasts.FORECASTER)
    assert len(list(Path(versions.folder).iterdir())) == 1

    laps_df, standings_df = Inputs(spark, odd_dir).tables(
        "raw_laps", "driver_standings"
    )
    model = ModelBundle.load(versions).models[forecasts.FORECASTER]
    table = warehouse.table("pole_forecast")
    expected_df = forecast(
        model, build_labelled_features(laps_df, standings_df)
    ).select(*table.columns)
    assert_same_rows(to_tuples(table.read()), to_tuples(expected_df))


def test_lap_stream_retracts_only_sessions_it_loaded(
    spark, odd_rows, odd_dir, tmp_path, warehouse
):
    table = warehouse.table("raw_laps")
    input_dir = str(tmp_path / "inputs")
    sql = f"SELECT {SESSION_KEYS} FROM raw_laps SEMI JOIN ({ingest_sql.SESSION_LOAD_REPORT}) USING ({SESSION_KEYS})"
    sessions = run_duckdb_query(odd_dir, f"{sql} GROUP BY ALL ORDER BY ALL").to_pylist()
    weather_only, skipped, reloaded = [
        session for session in sessions if session["season"] == 2024
    ][:3]
    unrequested = next(session for session in sessions if session["season"] == 2023)
    import_laps(Inputs(spark, odd_dir).table("raw_laps"), warehouse)
    history = [
        row
        for row in table.read().collect()
        if any(row[key] != value for key, value in reloaded.items())
    ]

    def make_lap(lap_id, session, time_ms, fresh_tyre=True):
        return (
            odd_rows["lap_feed"][0]
            | session
            | {"lap_id": lap_id, "lap_time_ms": time_ms, "fresh_tyre": fresh_tyre}
        )

    def ingest_batch(part, **tables):
        odd_tables.write(input_dir, tables, part)
        keep_lap_table(
            Inputs(spark, input_dir), warehouse, seasons=[2024], percent=120
        ).awaitTermination()
        assert_same_rows(to_tuples(table.read().filter("origin = 'stored'")), history)
        return sorted(
            row.lap_id for row in table.read().filter("origin = 'feed'").collect()
        )

    feed_sessions = (weather_only, skipped, reloaded, unrequested)
    samples = [
        odd_rows["weather_feed"][0] | session | {"sample_id": i}
        for i, session in enumerate(feed_sessions)
    ]
    laps = [
        make_lap(1, reloaded, 100),
        make_lap(2, reloaded, 119),
        make_lap(3, reloaded, 2**63 - 1),
    ]
    laps += [make_lap(4, skipped, 100, fresh_tyre=None), make_lap(5, unrequested, 100)]
    assert ingest_batch(
        0,
        event_schedule=odd_rows["event_schedule"],
        weather_feed=samples,
        lap_feed=laps,
    ) == [1, 2]
    assert ingest_batch(1, lap_feed=[make_lap(6, reloaded, 101, fresh_tyre=None)]) == []


def test_late_lap_rewrites_only_the_file_containing_its_weekend(
    spark, odd_rows, tmp_path, warehouse
):
    def list_part_files():
        return set(Path(warehouse.table("raw_laps").path).rglob("part-*"))

    input_dir = str(tmp_path / "inputs")
    odd_tables.write(input_dir, odd_rows)
    stored_laps = live.stream_ingest_laps(spark, input_dir, warehouse.folder).collect()
    files_before = list_part_files()
    source_lap = next(
        lap for lap in odd_rows["lap_feed"] if lap["lap_id"] == stored_laps[0].lap_id
    )
    odd_tables.write(input_dir, {"lap_feed": [source_lap | {"lap_id": -1}]}, 1)
    assert (
        live.stream_ingest_laps(spark, input_dir, warehouse.folder).count()
        == len(stored_laps) + 1
    )
    assert (
        len(files_before - list_part_files())
        == len(list_part_files() - files_before)
        == 1
    )
    assert len(files_before) >= 0.75 * len(
        {(lap.series_id, lap.season, lap.event_name) for lap in stored_laps}
    )


def test_micro_batches_use_adaptive_execution_and_respect_file_limit(
    spark, odd_rows, tmp_path, warehouse
):
    for part in range(3):
        odd_tables.write(tmp_path, {"lap_feed": odd_rows["lap_feed"][part::3]}, part)
    aqe_flags = []

    def record_aqe_usage(batch_df, _):
        aqe_flags.append(
            "AdaptiveSparkPlan"
            in batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
        )

    start(
        Inputs(spark, str(tmp_path), max_files_per_batch=1).stream("lap_feed"),
        warehouse,
        record_aqe_usage,
    ).awaitTermination()
    assert aqe_flags == [True] * 3
