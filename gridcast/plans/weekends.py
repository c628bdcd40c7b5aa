"""Weekend-level attributes: format, weather, track type and position in the season."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.values import flag, nan_to_null, one_hot
from gridcast.operators.groups import GROUP_ROWS
from gridcast.operators.history import dense_period_rank
from gridcast.operators.joins import null_safe_join
from gridcast.racing import (
    FIRST_EARLY_SPRINT_SEASON,
    SEASON_KEY,
    SESSION_KEY,
    SPRINT_SESSIONS,
    TRACK_TYPES,
    WEEKEND_KEY,
)

FLAG_COLUMNS = ("is_sprint", "weekend_rain_flag")
TRACK_COLUMNS = tuple(f"track_{track_type}" for track_type in TRACK_TYPES)
UNMAPPED_TRACK = "unmapped"


def weather_aggregates() -> list[Column]:
    """Return partial weather aggregates over laps that can be rolled up to any coarser grain."""
    track_temp = nan_to_null("track_temp")
    return [
        F.max("rainfall").alias("rainfall"),
        F.sum(track_temp).alias("temp_total"),
        F.count(track_temp).alias("temp_laps"),
    ]


def flag_aggregates() -> dict[str, Column]:
    """Return aggregates that flag whether a weekend had a sprint session and whether any lap had rain."""
    return {
        "is_sprint": F.max(flag(F.col("session_type").isin(*SPRINT_SESSIONS))),
        "weekend_rain_flag": F.max(flag(F.col("rainfall"))),
    }


def temperature_sums(session_filter: Column) -> tuple[Column, Column]:
    """Roll up :func:`weather_aggregates` over matching sessions. Sum / count is the mean track temperature per lap."""
    return F.sum(F.when(session_filter, F.col("temp_total"))), F.sum(
        F.when(session_filter, F.col("temp_laps"))
    )


def compute_weekend_flags(laps: DataFrame) -> DataFrame:
    """Return one row per weekend with its sprint and rain flags."""
    return laps.groupBy(*WEEKEND_KEY).agg(
        *(column.alias(name) for name, column in flag_aggregates().items())
    )


def compute_session_totals(laps: DataFrame) -> DataFrame:
    """Aggregate weather and lap counts per session and round."""
    return laps.groupBy(*SESSION_KEY, "round_number").agg(
        *weather_aggregates(), F.count("*").alias(GROUP_ROWS)
    )


def summarize_weekends(session_totals: DataFrame) -> DataFrame:
    """Roll up the output of :func:`compute_session_totals` to one row per weekend.

    The result has the columns of both :func:`compute_weekend_rounds` and :func:`compute_weekend_conditions`.
    """
    flags = flag_aggregates()
    pre_qualifying_session = (
        F.when(flags["is_sprint"].over(Window.partitionBy(*WEEKEND_KEY)) == 0, "FP3")
        .when(F.col("season") < FIRST_EARLY_SPRINT_SEASON, "FP1")
        .otherwise("SQ")
    )
    avg_pre_qualifying_temp = F.try_divide(
        *temperature_sums(F.col("session_type") == F.col("pre_quali_session"))
    )
    avg_weekend_temp = F.try_divide(*temperature_sums(F.lit(True)))
    return (
        session_totals.withColumn(
            "clean_round", dense_period_rank(SEASON_KEY, "round_number")
        )
        .withColumn("pre_quali_session", pre_qualifying_session)
        .groupBy(*WEEKEND_KEY, "pre_quali_session")
        .agg(
            *_min_round_aggregates(),
            *(aggregate.alias(name) for name, aggregate in flags.items()),
            F.coalesce(avg_pre_qualifying_temp, avg_weekend_temp).alias(
                "avg_pre_quali_temp"
            ),
            avg_pre_qualifying_temp.isNull().alias("used_fallback"),
        )
    )


def compute_weekend_conditions(laps: DataFrame) -> DataFrame:
    """Return each weekend's format, rain flag, and mean track temperature in the last session before qualifying.

    If that session has no reading, the temperature falls back to the weekend mean.
    """
    summary = summarize_weekends(compute_session_totals(laps))
    return summary.select(
        *WEEKEND_KEY,
        *FLAG_COLUMNS,
        "pre_quali_session",
        "avg_pre_quali_temp",
        "used_fallback",
    )


def compute_weekend_rounds(laps: DataFrame) -> DataFrame:
    """Return each weekend's ``round_number`` and ``clean_round``, its dense rank among the rounds that have laps."""
    rounds = laps.select(*WEEKEND_KEY, "round_number").distinct()
    ranked = rounds.withColumn(
        "clean_round", dense_period_rank(SEASON_KEY, "round_number")
    )
    return ranked.groupBy(*WEEKEND_KEY).agg(*_min_round_aggregates())


def build_weekend_calendar(laps: DataFrame) -> DataFrame:
    """Return the weekends that have laps, with ``place`` numbering them per season by round and then event name."""
    position = F.row_number().over(
        Window.partitionBy(*SEASON_KEY).orderBy("round_number", "event_name")
    )
    return compute_weekend_rounds(laps).withColumn("place", position)


def with_track_flags(rows: DataFrame, track_types: DataFrame) -> DataFrame:
    """Add ``track_type`` and its one-hot encoding. Unmapped events get a null type and all zeros."""
    return null_safe_join(rows, track_types, ["event_name"]).withColumns(
        one_hot("track_type", TRACK_TYPES, "track")
    )


def with_track_label(rows: DataFrame, track_types: DataFrame) -> DataFrame:
    """Add ``track_type`` for grouping, defaulting to ``UNMAPPED_TRACK`` for events missing from the lookup."""
    return null_safe_join(rows, track_types, ["event_name"]).fillna(
        {"track_type": UNMAPPED_TRACK}
    )


def compute_track_type_flags(laps: DataFrame, track_types: DataFrame) -> DataFrame:
    """Return one row per weekend with its track type and one-hot flags."""
    return with_track_flags(laps.select(*WEEKEND_KEY).distinct(), track_types)


def _min_round_aggregates() -> list[Column]:
    """Return aggregates that resolve conflicting round numbers within a weekend to the minimum."""
    return [F.min(name).alias(name) for name in ("round_number", "clean_round")]
