"""Tests for stored tables, scratch storage and input formats."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcast import scratch, settings
from gridcast.operators.reshape import from_records
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import StoredTable
from tests.compare import assert_same_rows, to_tuples

SCHEMA = "series_id bigint, season int, unit string, value int"
UNIT_KEY = ["series_id", "season", "unit"]
EXISTING_ROWS = [
    (1, 2023, "a", 1),
    (1, 2023, "a", 1),
    (1, 2024, "a", 2),
    (1, 2024, None, 3),
    (2, 2025, "b", 4),
]


@pytest.fixture
def frame(spark):
    return lambda *records: from_records(spark, records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    stored_table = StoredTable(spark, str(tmp_path / "a table"), SCHEMA)
    assert stored_table.read().isEmpty()
    stored_table.append(frame(*EXISTING_ROWS))
    return stored_table


def list_parquet_files(table, subdir=""):
    return set(Path(table.path, subdir).rglob("*.parquet"))


def test_append_missing_is_idempotent_and_preserves_existing_files(table, frame):
    files_before = list_parquet_files(table)
    for _ in range(2):
        table.append_missing(
            frame((1, 2024, "a", 9), (1, 2024, None, 9), (1, 2024, "c", 9)), UNIT_KEY
        )
    assert_same_rows(to_tuples(table.read()), [*EXISTING_ROWS, (1, 2024, "c", 9)])
    assert files_before < list_parquet_files(table)


def test_upsert_replaces_rows_by_key_and_rewrites_only_affected_partitions(
    table, frame, configure
):
    configure(settings.TABLE_SHARDS, 7)
    unaffected_files = list_parquet_files(table, "season=2024")
    table.upsert(frame((1, 2023, "a", 7), (3, 2023, "z", 8)), UNIT_KEY)
    assert_same_rows(
        to_tuples(table.read()),
        [(1, 2023, "a", 7), (3, 2023, "z", 8), *EXISTING_ROWS[2:]],
    )
    assert list_parquet_files(table, "season=2024") == unaffected_files


@pytest.mark.parametrize(
    ("broadcast_units", "copied_as_is"), [(100, True), (3, True), (2, False)]
)
def test_large_upsert_does_not_split_retained_rows_across_files(
    table, frame, configure, broadcast_units, copied_as_is
):
    """Three of the 43 incoming unit keys match existing rows."""
    historical_rows = [
        (1, season, f"old {i}", i) for season in (2023, 2024) for i in range(100)
    ]
    table.replace(frame(*EXISTING_ROWS, *historical_rows))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.gridcast.maxBroadcastUnits", broadcast_units)
    updated_rows = [
        (1, 2023, "a", -1),
        (1, 2024, "a", -1),
        (1, 2024, None, -1),
        (1, 2024, None, -1),
    ]
    incoming_rows = updated_rows + [(1, 2024, f"new {i}", -1) for i in range(40)]

    table.upsert(frame(*incoming_rows), UNIT_KEY)
    assert_same_rows(
        to_tuples(table.read()), [*historical_rows, *incoming_rows, EXISTING_ROWS[4]]
    )
    rows_per_file = sorted(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(table, "season=2024")
    )
    assert rows_per_file == ([43, 100] if copied_as_is else [143])


def test_read_units_with_many_keys_does_not_shuffle_table(
    table, frame, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = table.read_units(
        frame(*((series_id, 2025, "b", 0) for series_id in range(2, 1000))),
        ["series_id"],
    )
    result_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert to_tuples(result_df) == [EXISTING_ROWS[4]]


def test_replace_units_deletes_units_without_new_rows_even_if_partition_becomes_empty(
    spark, table, frame
):
    table.replace_units(frame(), UNIT_KEY, frame(EXISTING_ROWS[0], EXISTING_ROWS[3]))
    assert_same_rows(
        to_tuples(spark.read.parquet(table.path).select(*table.columns)),
        [EXISTING_ROWS[2], EXISTING_ROWS[4]],
    )


def test_replace_drops_old_partitions_and_respects_keep_if_empty(table, frame):
    table.replace(frame(), keep_if_empty=True)
    assert_same_rows(to_tuples(table.read()), EXISTING_ROWS)
    table.replace(frame((1, 2024, "n", 0)), keep_if_empty=True)
    assert to_tuples(table.read()) == [(1, 2024, "n", 0)]
    table.replace(frame())
    assert table.read().isEmpty()


def test_replace_season_preserves_other_seasons(table, frame):
    table.replace(frame((9, 2024, "n", 0), (9, 2025, "n", 0)), season=2024)
    assert_same_rows(
        to_tuples(table.read()),
        [*EXISTING_ROWS[:2], (9, 2024, "n", 0), EXISTING_ROWS[4]],
    )


def test_compact_reduces_file_count_and_preserves_rows(table, frame):
    table.append(frame(*EXISTING_ROWS))
    num_files_before = len(list_parquet_files(table))
    table.compact()
    assert len(list_parquet_files(table)) == num_files_before / 2
    assert_same_rows(to_tuples(table.read()), EXISTING_ROWS * 2)


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("value") < 4, 0).otherwise(F.raise_error(F.lit("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_same_rows(to_tuples(table.read()), EXISTING_ROWS)


@pytest.mark.parametrize("step", ["_write", "_empty"])
def test_replace_is_atomic_when_interrupted(spark, table, frame, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, step, Mock(side_effect=InterruptedError))
        table.replace(frame((1, 2024, "n", 0)))
    expected = EXISTING_ROWS if step == "_write" else [(1, 2024, "n", 0)]
    reopened_table = StoredTable(spark, table.path, SCHEMA)
    assert_same_rows(to_tuples(reopened_table.read()), expected)

    reopened_table.append(frame((2, 2025, "later", 5)))
    assert_same_rows(
        to_tuples(spark.read.parquet(table.path).select(*table.columns)),
        [*expected, (2, 2025, "later", 5)],
    )
    assert all(pq.read_metadata(file).num_rows for file in list_parquet_files(table))


def test_compact_applies_increased_shard_count(table, frame, configure):
    new_rows = [(series_id, 2025, "c", 0) for series_id in range(3, 30)]
    table.append(frame(*new_rows))
    configure(settings.TABLE_SHARDS, 5)
    table.compact()
    assert len(list_parquet_files(table, "season=2025")) == 5
    table.upsert(frame(*new_rows), UNIT_KEY)
    assert_same_rows(to_tuples(table.read()), EXISTING_ROWS + new_rows)


def test_read_units_prunes_files_and_pushes_down_key_filters(
    spark, tmp_path, frame, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    table = StoredTable(spark, str(tmp_path), SCHEMA, weekend="unit")
    rows = [(1, 2024, unit, 0) for unit in "abcdef"]
    table.append(frame(*rows))
    unit_df = table.read_units(frame(rows[2]), UNIT_KEY)
    unit_df.explain()
    assert "EqualTo(unit,c)" in capsys.readouterr().out
    assert to_tuples(unit_df) == [rows[2]] and len(unit_df.inputFiles()) == 1 < len(
        list_parquet_files(table)
    )
    assert_same_rows(to_tuples(table.read_units(frame(rows[2]), ["series_id"])), rows)


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, frame):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path), SCHEMA).replace(frame(*EXISTING_ROWS))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scope_deletes_only_its_own_scratch_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_iterative_job_keeps_only_latest_checkpoint_and_cleans_up_on_return(spark):
    checkpoint_files = []

    @scratch.self_contained
    def increment_ids(df):
        checkpointer = scratch.Succession("numbers")
        for _ in range(3):
            df = checkpointer.replace(df.withColumn("id", F.col("id") + 1))
            checkpoint_files.append(Path(df.inputFiles()[0].removeprefix("file:")))
            assert [
                file for file in checkpoint_files if file.exists()
            ] == checkpoint_files[-1:]
        return df

    assert (
        to_tuples(increment_ids(spark.range(1))) == [(3,)]
        and not checkpoint_files[-1].exists()
    )
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_CONF, None) is None


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)


@pytest.mark.parametrize(
    "name", ["event_schedule", "lap_feed", "weather_feed", "standings_feed"]
)
def test_feeds_round_trip_through_partitioned_json(spark, odd_dir, tmp_path, name):
    original_df = Inputs(spark, odd_dir).table(name)
    original_df.write.partitionBy("season").json(str(tmp_path / f"{name}.json"))
    json_df = Inputs(spark, str(tmp_path)).table(name)
    assert_same_rows(
        to_tuples(json_df.select(*original_df.columns)), to_tuples(original_df)
    )


def test_reads_lookup_table_from_csv(spark, tmp_path):
    (tmp_path / "team_slugs.csv").write_text(
        'team_name,team_slug\n"Red, ""Works"" ",red\n'
    )
    assert to_tuples(Inputs(spark, str(tmp_path)).table("team_slugs")) == [
        ('Red, "Works" ', "red")
    ]


def test_malformed_or_missing_feed_raises(spark, tmp_path):
    (tmp_path / "event_schedule.json").write_text(
        json.dumps({"series_id": 1, "season": "last"})
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Inputs(spark, str(tmp_path)).table("event_schedule").collect()
    with pytest.raises(FileNotFoundError, match="lap_feed"):
        Inputs(spark, str(tmp_path)).table("lap_feed")
