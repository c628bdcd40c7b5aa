"""Queries that ingest feeds and landed files into warehouse tables and report what was loaded or skipped."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.functions.values import nan_to_null
from gridcast.jobs import features, lap_files, laps, standings
from gridcast.plans import lap_feed, quality, standings_feed
from gridcast.plans.standings_feed import (
    CHAMPIONSHIPS,
    CONSTRUCTORS,
    DRIVERS,
    Championship,
)
from gridcast.racing import COMPARED_LIMITS, DEFAULT_SEASONS, SESSION_KEY
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse


def ingest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the quick laps of every valid, scheduled session, joined with weather."""
    warehouse = Warehouse.temporary(spark)
    laps.load_laps(Inputs(spark, data_dir), warehouse)
    return warehouse.table("raw_laps").read().drop("origin")


def ingest_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cumulative driver standings after each round from the nested feed responses."""
    return _load_and_read_standings(spark, data_dir, DRIVERS)


def ingest_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cumulative constructor standings after each round from the nested feed responses."""
    return _load_and_read_standings(spark, data_dir, CONSTRUCTORS)


def session_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status or skip reason for every scheduled session."""
    return lap_feed.session_load_report(*Inputs(spark, data_dir).tables(*laps.FEEDS))


def standings_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the standings load status or skip reason for every scheduled round."""
    schedule, feed = Inputs(spark, data_dir).tables("event_schedule", "standings_feed")
    return standings_feed.build_load_report(
        standings_feed.get_requested_rounds(schedule, feed)
    )


def quick_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the lap feed to laps within 107% of their session's fastest lap time."""
    return lap_feed.quick_laps(Inputs(spark, data_dir).table("lap_feed"))


def quick_limit_impact(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = COMPARED_LIMITS
) -> DataFrame:
    """Count the laps, drivers and sessions that would be loaded or dropped at each quick-lap threshold."""
    return lap_feed.compute_limit_impact(
        *Inputs(spark, data_dir).tables(*laps.FEEDS), limits
    )


def lap_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lap in the feed to a weather sample taken during it, falling back to the latest earlier sample."""
    return lap_feed.lap_weather(
        *Inputs(spark, data_dir).tables("lap_feed", "weather_feed")
    ).drop(*SESSION_KEY)


def read_lap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read laps from the landed JSON Lines files, excluding sessions with a corrupt or unreadable file."""
    warehouse = Warehouse.temporary(spark)
    lap_files.load_lap_files(Inputs(spark, data_dir).table("lap_files"), warehouse)
    return warehouse.table("file_laps").read()


def quarantine_lap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every landed lap file so that sessions with bad files can be refetched."""
    file_statuses = lap_files.quarantine_lap_files(
        Inputs(spark, data_dir).table("lap_files"), Warehouse.temporary(spark)
    )
    return file_statuses.select(
        "file_id",
        "series_id",
        "file_path",
        "status",
        "good_lines",
        "bad_lines",
        "first_bad_line",
    )


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sessions from landed files and report the added laps and feature changes per weekend."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    features.import_history(inputs, warehouse)
    return lap_files.backfill_sessions(inputs, warehouse)


def append_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sessions from the feeds to the lap table and summarize it by session."""
    inputs, warehouse = _seed_lap_warehouse(spark, data_dir)
    laps.append_new_sessions(inputs, warehouse)
    return _summarize_sessions_by_origin(warehouse)


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sessions from the feeds into the lap table and summarize it by session."""
    inputs, warehouse = _seed_lap_warehouse(spark, data_dir)
    laps.upsert_sessions(inputs, warehouse)
    return _summarize_sessions_by_origin(warehouse)


def reload_season(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASONS[-1]
) -> DataFrame:
    """Reload one season from the feeds into the lap table and summarize the table by session."""
    inputs, warehouse = _seed_lap_warehouse(spark, data_dir)
    laps.reload_season(inputs, warehouse, season)
    return _summarize_sessions_by_origin(warehouse)


def resume_lap_ingest(
    spark: SparkSession, data_dir: str, stopped_in: int = 2024
) -> DataFrame:
    """Simulate an interrupted load, resume it, and summarize the lap table by session.

    The first attempt stops in the worst-case state: season ``stopped_in`` is written but not marked complete.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_id = "drill"
    laps.load_by_season(
        inputs,
        warehouse,
        run_id,
        [season for season in DEFAULT_SEASONS if season < stopped_in],
    )
    laps.load_season(inputs, warehouse, stopped_in)

    laps.load_by_season(inputs, warehouse, run_id)
    lap_count, *lap_time_aggs = _session_aggregates()
    laps_by_session = (
        warehouse.table("raw_laps").read().groupBy(*SESSION_KEY, "round_number")
    )
    return laps_by_session.agg(
        lap_count, F.count_distinct("lap_id").alias("distinct_laps"), *lap_time_aggs
    )


def upsert_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and amended rounds from the feed into both standings tables and return their union."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def upsert_and_read(championship: Championship) -> DataFrame:
        standings.import_standings(inputs, warehouse, championship)
        standings.upsert_standings(inputs, warehouse, championship)
        return warehouse.table(championship.table).read()

    return quality.union_standings(
        *run_concurrently(
            spark, *(partial(upsert_and_read, kind) for kind in CHAMPIONSHIPS)
        )
    )


def _load_and_read_standings(
    spark: SparkSession, data_dir: str, championship: Championship
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    standings.load_standings(Inputs(spark, data_dir), warehouse, championship)
    return warehouse.table(championship.table).read().drop("origin")


def _seed_lap_warehouse(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    laps.import_laps(inputs.table("raw_laps"), warehouse)
    return inputs, warehouse


def _summarize_sessions_by_origin(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table("raw_laps")
        .read()
        .groupBy(*SESSION_KEY, "origin")
        .agg(*_session_aggregates())
    )


def _session_aggregates() -> list[Column]:
    lap_time = nan_to_null("lap_time")
    return [
        F.count("*").alias("laps"),
        F.min(lap_time).alias("best_lap"),
        F.avg(lap_time).alias("mean_lap"),
    ]
