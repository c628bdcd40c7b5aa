"""Features built only from data available before qualifying starts.

The wide table requires a qualifying entry, and its top speed and rain features leak qualifying data. These
features have neither limitation, so they can be used to score debutants and upcoming qualifying sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.values import flag
from gridcast.operators.groups import GroupOperations
from gridcast.operators.reshape import pivot_column_names, pivot_aggregates
from gridcast.plans import form, momentum, pace, weekends
from gridcast.racing import (
    DRIVER_WEEKEND_KEY,
    FIRST_EARLY_SPRINT_SEASON,
    PRACTICE_SESSIONS,
    QUALIFYING,
    WEEKEND_KEY,
)

_METRICS = ("session_rank", "delta_to_leader")
_EARLY_SESSION_TYPES = (*PRACTICE_SESSIONS, "SQ")

EARLY_FEATURES = (
    "is_sprint",
    *pivot_column_names(_METRICS, _EARLY_SESSION_TYPES),
    "max_speed_st",
    "avg_track_temp",
    "rain_flag",
    "recent_q_form",
    "driver_points_last_3",
    "q_rank_last_year",
)


def pre_qualifying_features(laps: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Build one row per driver and weekend with a pre-qualifying lap, flagged ``upcoming`` until qualifying has laps."""
    return build_labelled_features(laps, driver_standings).drop("target")


def build_labelled_features(laps: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Build the pre-qualifying features with the qualifying rank as ``target``, where available."""
    return build_features_from_weekends(
        aggregate_driver_weekends(pace.aggregate_stints(laps), laps), driver_standings
    )


def aggregate_driver_weekends(
    stints: DataFrame, laps: DataFrame | None = None
) -> DataFrame:
    """Aggregate, per driver and weekend, the features that depend only on that weekend's laps."""
    return pace.apply_to_stints(stints, _aggregate_weekend_features, laps)


def build_features_from_weekends(
    driver_weekends: DataFrame, driver_standings: DataFrame
) -> DataFrame:
    """Add driver history and standings features to the output of :func:`aggregate_driver_weekends`."""
    rows = _with_history_features(driver_weekends).filter("ran_early")
    return momentum.with_driver_points_asof(rows, driver_standings).select(
        *DRIVER_WEEKEND_KEY,
        "upcoming",
        *EARLY_FEATURES,
        F.col("q_rank").cast("double").alias("target"),
    )


def _is_pre_qualifying_session() -> Column:
    session_type = F.col("session_type")
    is_early_sprint_season = F.col("season") >= FIRST_EARLY_SPRINT_SEASON
    sprint_condition = (session_type == "FP1") | (
        (session_type == "SQ") & is_early_sprint_season
    )
    return F.when(F.col("is_sprint") == 1, sprint_condition).otherwise(
        session_type.isin(*PRACTICE_SESSIONS)
    )


def _aggregate_weekend_features(
    stints: DataFrame, groups: GroupOperations
) -> DataFrame:
    is_qualifying = F.col("session_type") == QUALIFYING
    is_pre_qualifying = F.isnotnull("early_session")
    calendar_aggs = {
        "is_sprint": weekends.flag_aggregates()["is_sprint"],
        "upcoming": F.min(~is_qualifying),
        "first_round": F.min("round_number"),
    }
    temp_sum, temp_count = weekends.temperature_sums(is_pre_qualifying)
    weather_aggs = {
        "rain_flag": F.max(flag(is_pre_qualifying & F.col("rainfall"))),
        "early_temp_total": temp_sum,
        "early_temp_laps": temp_count,
    }
    rows = groups.spread(stints, WEEKEND_KEY, calendar_aggs)
    rows = rows.withColumn(
        "early_session", F.when(_is_pre_qualifying_session(), F.col("session_type"))
    )
    rows = groups.spread(rows, WEEKEND_KEY, weather_aggs)
    entries = pace.with_rank(
        pace.with_leader_gap(rows, groups).filter("is_entry"), groups
    )
    return entries.groupBy(*DRIVER_WEEKEND_KEY).agg(
        *pivot_aggregates(_METRICS, "early_session", _EARLY_SESSION_TYPES),
        *(F.max(name).alias(name) for name in ("is_sprint", "upcoming", "rain_flag")),
        F.max("first_round").alias("round_number"),
        F.max(F.try_divide("early_temp_total", "early_temp_laps")).alias(
            "avg_track_temp"
        ),
        F.max(F.when(is_pre_qualifying, F.col("top_speed"))).alias("max_speed_st"),
        F.max(is_pre_qualifying).alias("ran_early"),
        F.max(is_qualifying).alias("qualified"),
        F.max(F.when(is_qualifying, F.col("session_rank"))).alias("q_rank"),
    )


def _with_history_features(rows: DataFrame) -> DataFrame:
    # Wrap post-qualifying form in a struct so the forward fill propagates a null form instead of skipping it.
    post_qualifying_form = form.mean_recent_rank(
        "q_rank", form.career_window("qualified"), including_current=True
    )
    history_window = form.career_window().rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(
        "after",
        F.when(F.col("qualified"), F.struct(post_qualifying_form.alias("form"))),
    ).withColumns(
        {
            "recent_q_form": F.last("after", ignorenulls=True).over(history_window)[
                "form"
            ],
            "q_rank_last_year": form.lag_at_same_event("q_rank", seasons_ago=1),
        }
    )
