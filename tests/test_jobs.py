"""End-to-end tests of the CLI jobs, including reruns and recovery after an interruption."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridcast import cli
from gridcast.jobs import laps, modelling
from gridcast.plans import lap_feed
from gridcast.queries import features_sql, ingest_sql, scoring_sql
from gridcast.queries.ingest import quick_laps
from gridcast.sources.inputs import Inputs
from tests import odd_tables
from tests.compare import assert_matches_sql, run_duckdb_query, to_tuples


@pytest.fixture
def run(warehouse, odd_dir):
    def run_command(command, input_dir=odd_dir):
        cli.main(
            [
                *command.split(),
                *(("--input", input_dir) if input_dir else ()),
                "--output",
                warehouse.folder,
            ]
        )

    return run_command


def list_part_files(warehouse, table_name):
    return set(Path(warehouse.table(table_name).path).rglob("part-*"))


def test_full_load_is_idempotent_and_failed_or_empty_load_preserves_data(
    run, warehouse, odd_dir, monkeypatch, capsys
):
    for command in ("load-laps --seasons 2021 2022", "load-laps"):
        run(command)
    assert "bad_tyre_flag" in capsys.readouterr().out
    skipped_sql = f"""
        SELECT * EXCLUDE (laps, quick_laps, samples) FROM ({ingest_sql.SESSION_LOAD_REPORT}) WHERE status <> 'loaded'
    """
    assert_matches_sql(warehouse.table("skipped_sessions").read(), odd_dir, skipped_sql)

    run("load-laps --seasons 1999")
    original = lap_feed.storable_laps
    monkeypatch.setattr(
        lap_feed,
        "storable_laps",
        lambda *feeds: original(*feeds).withColumn("lap_time", F.lit(0.0)),
    )
    with pytest.raises(Exception, match="unsound lap"):
        run("load-laps")
    assert_matches_sql(
        warehouse.table("raw_laps").read().drop("origin"),
        odd_dir,
        ingest_sql.INGEST_LAPS,
    )


def test_load_applies_custom_threshold_and_treats_max_lap_time_as_slow(
    run, warehouse, odd_rows, tmp_path
):
    input_dir = str(tmp_path / "inputs")
    slow_laps = [
        lap | {"lap_id": -1 - lap["lap_id"], "lap_time_ms": 2**63 - 1}
        for lap in odd_rows["lap_feed"][::20]
    ]
    odd_tables.write(
        input_dir, odd_rows | {"lap_feed": odd_rows["lap_feed"] + slow_laps}
    )
    run("load-laps --percent 103", input_dir)
    expected_sql = ingest_sql.LAPS_WITHIN_PERCENT.format(percent=103)
    assert_matches_sql(
        warehouse.table("raw_laps").read().drop("origin"), input_dir, expected_sql
    )
    assert_matches_sql(
        quick_laps(warehouse.spark, input_dir), input_dir, ingest_sql.QUICK_LAPS
    )


def test_backfill_preserves_existing_laps_and_is_idempotent(run, warehouse, data_dir):
    def count_skipped():
        return dict(
            to_tuples(
                warehouse.table("skipped_file_sessions")
                .read()
                .groupBy("status")
                .count()
            )
        )

    run("import-history", data_dir)
    imported_files = list_part_files(warehouse, "raw_laps")
    run("backfill", data_dir)
    files = (
        list_part_files(warehouse, "raw_laps"),
        list_part_files(warehouse, "features"),
    )
    skipped = count_skipped()
    assert imported_files < files[0] and skipped["damaged"]
    run("backfill", data_dir)
    assert (
        list_part_files(warehouse, "raw_laps"),
        list_part_files(warehouse, "features"),
    ) == files
    assert count_skipped()["already_stored"] > skipped.get("already_stored", 0)


def test_empty_load_or_upsert_preserves_standings(run, warehouse, odd_dir):
    for command in (
        "load-standings --kinds driver",
        "load-standings --seasons 1999",
        "upsert-standings --seasons 1999",
    ):
        run(command)
    standings_df = Inputs(warehouse.spark, warehouse.folder).table("driver_standings")
    columns = warehouse.table("driver_standings").columns[:-1]
    assert_matches_sql(
        standings_df.select(*columns), odd_dir, ingest_sql.INGEST_DRIVER_STANDINGS
    )


def test_restarted_load_processes_only_incomplete_seasons(
    run, warehouse, odd_dir, monkeypatch
):
    loaded_seasons, load_season = [], laps.load_season

    def fail_after_first_2024_load(inputs, target, season, percent):
        load_season(inputs, target, season, percent)
        loaded_seasons.append(season)
        if loaded_seasons == [2023, 2024]:
            raise InterruptedError

    monkeypatch.setattr(laps, "load_season", fail_after_first_2024_load)
    command = "load-by-season --run-id night --seasons 2025 2023 2024"
    with pytest.raises(InterruptedError):
        run(command)
    run(command)
    run(command)
    assert loaded_seasons == [2023, 2024, 2024, 2025]
    expected_sql = f"SELECT * FROM ({ingest_sql.INGEST_LAPS}) WHERE season >= 2023"
    assert_matches_sql(
        warehouse.table("raw_laps").read().drop("origin"), odd_dir, expected_sql
    )


def test_feature_refresh_matches_full_build_and_is_idempotent(run, warehouse, odd_dir):
    run("import-history")
    run("refresh-features")
    assert_matches_sql(
        warehouse.table("features").read(), odd_dir, features_sql.REFRESH_FEATURE_TABLE
    )
    files = list_part_files(warehouse, "features")
    run("refresh-features")
    assert list_part_files(warehouse, "features") == files


def test_pipeline_resumes_from_first_incomplete_stage(
    run, warehouse, data_dir, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    def get_upstream_outputs():
        return (
            list_part_files(warehouse, "raw_laps"),
            list_part_files(warehouse, "features"),
            warehouse.models("qualifying").latest(),
        )

    command = "run --run-id night --trees 5"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(modelling, "score_features", interrupt)
        run(command, data_dir)
    outputs_before_restart = get_upstream_outputs()
    run(command, data_dir)
    assert get_upstream_outputs() == outputs_before_restart

    picks_df = warehouse.table("pole_picks").read()
    weekends_sql = f"""
        SELECT series_id, season, event_name, count(*) AS candidates,
               min(driver) FILTER (session_rank_q = 1) AS pole_driver
        FROM ({features_sql.FEEDS_TO_FEATURES}) WHERE season = 2025 AND session_rank_q IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        picks_df.filter("model_name = 'boost_b'").select(picks_df.columns[1:6]),
        data_dir,
        weekends_sql,
    )
    ratios = (
        picks_df.groupBy("model_name")
        .agg(F.avg("pick_rank") / F.avg((F.col("candidates") + 1) / 2))
        .collect()
    )
    assert len(ratios) == 4 and all(
        ratio_to_random <= 0.8 for _, ratio_to_random in ratios
    )

    run("train --trees 2", input_dir=None)
    assert "recent_q_form" in capsys.readouterr().out
    run("score", input_dir=None)
    hits_df = warehouse.spark.read.csv(warehouse.reports("hits").latest(), header=True)
    assert {"hit_forest", "label_boost_c"} <= set(
        hits_df.columns
    ) and not hits_df.isEmpty()


def test_backtest_command_uses_given_holdout_season(spark, data_dir, capsys):
    cli.main(
        [
            "backtest",
            "--input",
            data_dir,
            "--holdout",
            "2024",
            "--trees",
            "2",
            "--exclude",
            "max_speed_st",
        ]
    )
    sql = f"SELECT count_if(season < 2024), count_if(season = 2024) FROM ({features_sql.TRAINING_MATRIX})"
    ((train_count, test_count),) = to_tuples(run_duckdb_query(data_dir, sql))
    assert f"|forest|{train_count}|{test_count}|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_features_command_shows_five_rows(run, capsys):
    run("features")
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines())
        == 1 + 5
    )


def test_reports_sort_models_by_rank_and_weekends_by_name(run, warehouse, data_dir):
    def read_report_lines(name):
        parts = sorted(Path(warehouse.reports(name).latest()).glob("part-*"))
        return [line for part in parts for line in part.read_text().splitlines()]

    run("evaluate-forecasts", data_dir)
    scorecard = run_duckdb_query(
        data_dir, f"{scoring_sql.MODEL_SCORECARD} ORDER BY place"
    ).to_pylist()
    template = "{place} {model_name} {mae:.2f} {top_pick_mae:.2f} {hits} {hit_pct:.1f} {top3_pct:.1f}"
    assert [line.split() for line in read_report_lines("scorecard")[1:]] == [
        template.format(**row).split() for row in scorecard
    ]

    sql = f"SELECT DISTINCT series_id, season, event_name, event_title, pole_driver FROM ({scoring_sql.POLE_REPORT})"
    weekends = sorted(to_tuples(run_duckdb_query(data_dir, sql)))
    headings = [
        f"Series {series}, {season}, {title}: pole for {pole}"
        for series, season, _, title, pole in weekends
    ]
    assert [
        line for line in read_report_lines("poles") if not line.startswith(" ")
    ] == headings


@pytest.mark.parametrize("command", ["", *cli.COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command.split(), "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
