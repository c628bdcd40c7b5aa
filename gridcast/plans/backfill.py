"""Backfill sessions missing from the stored laps using landed lap files."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.joins import null_safe_join
from gridcast.plans.features import FEATURE_TABLE_TYPES
from gridcast.plans.lap_feed import LOADED
from gridcast.plans.lap_files import FILE_SESSION_KEY
from gridcast.racing import (
    DEFAULT_SEASONS,
    FEATURE_KEY,
    QUICK_LAP_PERCENT,
    SEASON_KEY,
    SESSION_KEY,
    SESSION_TYPES,
    WEEKEND_KEY,
)

_ROUND_KEY = (*SEASON_KEY, "round_number")
_FLOAT_TOLERANCE = 1e-9


def classify_sessions(
    file_laps: DataFrame,
    schedule: DataFrame,
    stored_laps: DataFrame,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    cutoff_percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Return each session in the files with its ``event_name``, ``best_time`` and ``status`` (loaded or skip reason).

    Files identify a round, which maps to its minimum event name in the schedule. Rounds sharing a name are one weekend.
    """
    event_names = (
        schedule.filter(F.col("round_number") > 0)
        .groupBy(*_ROUND_KEY)
        .agg(F.min("event_name").alias("event_name"))
    )
    best_times = file_laps.groupBy(*FILE_SESSION_KEY).agg(
        F.min("lap_time").alias("best_time"),
        F.min(F.when(F.isnull("fresh_tyre"), F.col("lap_time"))).alias(
            "best_unflagged"
        ),
    )
    with_event_names = null_safe_join(best_times, event_names, _ROUND_KEY)
    sessions = with_event_names.groupBy(*SESSION_KEY).agg(
        F.collect_list("round_number").alias("rounds"),
        *(F.min(name).alias(name) for name in ("best_time", "best_unflagged")),
    )
    with_stored_flag = null_safe_join(
        sessions,
        stored_laps.select(*SESSION_KEY, F.lit(True).alias("is_stored")).distinct(),
        SESSION_KEY,
    )
    status = (
        F.when(
            ~(
                F.col("season").isin(*seasons)
                & F.col("session_type").isin(*SESSION_TYPES)
            ),
            "not_requested",
        )
        .when(F.isnull("event_name"), "unscheduled")
        .when(F.col("is_stored"), "already_stored")
        .when(
            ~_is_quick_lap("best_time", cutoff_percent).eqNullSafe(True),
            "no_quick_laps",
        )
        .when(_is_quick_lap("best_unflagged", cutoff_percent), "bad_tyre_flag")
        .otherwise(LOADED)
    )
    return with_stored_flag.select(
        *SESSION_KEY,
        F.explode("rounds").alias("round_number"),
        "best_time",
        status.alias("status"),
    )


def select_backfill_laps(
    file_laps: DataFrame,
    session_statuses: DataFrame,
    cutoff_percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Return the quick laps of the sessions to load. Lap files have no lap ID, so laps are not deduplicated."""
    sessions_to_load = session_statuses.filter(F.col("status") == LOADED).drop("status")
    return (
        null_safe_join(file_laps, sessions_to_load, FILE_SESSION_KEY, "inner")
        .filter(_is_quick_lap("lap_time", cutoff_percent))
        .drop("best_time")
    )


def summarize_weekend_changes(
    laps: DataFrame, is_added: Column, old_features: DataFrame, new_features: DataFrame
) -> DataFrame:
    """Summarize total laps, added laps and new or changed feature rows for each weekend."""
    lap_counts = laps.groupBy(*WEEKEND_KEY).agg(
        F.count("*").alias("laps"),
        F.count_distinct(F.when(is_added, F.col("session_type"))).alias(
            "added_sessions"
        ),
        F.count_if(is_added).alias("added_laps"),
        F.avg(F.when(is_added, F.col("lap_time"))).alias("mean_added_lap"),
    )
    joined_features = null_safe_join(
        new_features,
        old_features.select(*FEATURE_KEY, F.struct("*").alias("old")),
        FEATURE_KEY,
    )
    unchanged_conditions = (
        _is_unchanged(name) for name in FEATURE_TABLE_TYPES if name not in FEATURE_KEY
    )
    row_counts = joined_features.groupBy(*WEEKEND_KEY).agg(
        F.count("*").alias("feature_rows"),
        F.count_if(~reduce(and_, unchanged_conditions, F.isnotnull("old"))).alias(
            "changed_rows"
        ),
    )
    return lap_counts.join(row_counts, list(WEEKEND_KEY), "left").fillna(
        0, ["feature_rows", "changed_rows"]
    )


def _is_quick_lap(time_col: str, cutoff_percent: int) -> Column:
    """Check that a lap is under the cutoff, using decimals so that rounding never admits a lap exactly on it."""
    return (
        F.col(time_col).try_cast("decimal(27,9)") * 100
        < F.col("best_time").try_cast("decimal(27,9)") * cutoff_percent
    )


def _is_unchanged(name: str) -> Column:
    new, old = F.col(name), F.col("old")[name]
    return F.coalesce(F.abs(new - old) <= _FLOAT_TOLERANCE, new.eqNullSafe(old))
