"""A driver's qualifying history: recent form, and the result at the same event a season earlier."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.operators.history import lagged_period_aggregate, rolling
from gridcast.operators.joins import null_safe_join, join_previous_period
from gridcast.plans import pace
from gridcast.plans.weekends import compute_weekend_rounds
from gridcast.racing import (
    DRIVER_KEY,
    DRIVER_WEEKEND_KEY,
    RECENT_RESULT_COUNT,
    WEEKEND_KEY,
)

_DRIVER_EVENT_KEY = (*DRIVER_KEY, "event_name")


def career_window(*partition_columns: str) -> WindowSpec:
    """Return a window partitioned by driver and ``partition_columns``, in calendar order across seasons."""
    return Window.partitionBy(*DRIVER_KEY, *partition_columns).orderBy(
        "season", "round_number", "event_name"
    )


def mean_recent_rank(
    rank_column: str, window: WindowSpec, *, including_current: bool = False
) -> Column:
    """Return the rolling mean rank over the last three qualifying sessions.

    An entry without a lap time counts towards the window size but is excluded from the mean.
    """
    return rolling(
        F.avg(rank_column),
        window,
        RECENT_RESULT_COUNT,
        lag=0 if including_current else 1,
    )


def lag_at_same_event(value_column: str, seasons_ago: int) -> Column:
    """Return the driver's value at the same event exactly ``seasons_ago`` seasons earlier, regardless of team."""
    return lagged_period_aggregate(
        F.max(value_column), _DRIVER_EVENT_KEY, "season", seasons_ago
    )


def compute_qualifying_form(laps: DataFrame) -> DataFrame:
    """Return each qualifying entry with its rank and the driver's form before that session."""
    qualifying = pace.filter_qualifying_laps(laps)
    ranked = pace.apply_per_weekend(
        pace.compute_best_laps(qualifying), pace.with_rank, qualifying
    )
    return null_safe_join(ranked, compute_weekend_rounds(laps), WEEKEND_KEY).select(
        *DRIVER_WEEKEND_KEY,
        "round_number",
        F.col("session_rank").alias("q_rank"),
        mean_recent_rank("session_rank", career_window()).alias("recent_q_form"),
    )


def get_last_year_qualifying(laps: DataFrame) -> DataFrame:
    """Return the previous season's qualifying rank and gap at the same event for each driver and weekend."""
    results = pace.compute_session_ranking(pace.filter_qualifying_laps(laps)).select(
        *DRIVER_WEEKEND_KEY,
        F.col("session_rank").alias("q_rank_last_year"),
        F.col("delta_to_leader").alias("q_delta_last_year"),
    )
    driver_weekends = (
        laps.filter(F.isnotnull("driver")).select(*DRIVER_WEEKEND_KEY).distinct()
    )
    return join_previous_period(driver_weekends, results, _DRIVER_EVENT_KEY, "season")


def compute_current_form(ranks: DataFrame) -> DataFrame:
    """Return each driver's latest qualifying result and their form including that result.

    ``ranks`` must have one ``q_rank`` per driver and weekend.
    """
    window = career_window()
    return (
        ranks.withColumns(
            {
                "qualifyings": F.row_number().over(window).cast("bigint"),
                "current_form": mean_recent_rank(
                    "q_rank", window, including_current=True
                ),
                "is_latest": F.lead("season").over(window).isNull(),
            }
        )
        .filter("is_latest")
        .withColumnsRenamed(
            {"season": "last_season", "event_name": "last_event", "q_rank": "last_rank"}
        )
        .select(
            *DRIVER_KEY,
            "qualifyings",
            "last_season",
            "last_event",
            "last_rank",
            "current_form",
        )
    )
