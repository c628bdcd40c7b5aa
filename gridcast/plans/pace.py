"""Driver pace metrics per session, relative to the field, the team and the driver's own best sectors.

Laps are aggregated to stints before any shuffle, and all downstream steps operate on stints.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.values import nan_to_null, replace_nan_with_null
from gridcast.operators.groups import (
    GroupOperations,
    apply_by_group_size,
    top_n_per_group,
    repartition_by_row_count,
)
from gridcast.operators.joins import null_safe_join
from gridcast.operators.reshape import pivot_column_names, pivot_aggregates
from gridcast.plans import weekends
from gridcast.racing import (
    DRIVER_WEEKEND_KEY,
    ENTRY_KEY,
    QUALIFYING,
    SESSION_KEY,
    SESSION_TYPES,
    TEAM_SESSION_KEY,
    WEEKEND_KEY,
)

SECTOR_TIMES = ("sector1_time", "sector2_time", "sector3_time")
BEST_SECTORS = ("best_sector1", "best_sector2", "best_sector3")
SESSION_METRICS = (
    "delta_to_leader",
    "delta_to_teammate",
    "session_rank",
    "theoretical_delta",
)
SESSION_COLUMNS = pivot_column_names(SESSION_METRICS, SESSION_TYPES)

STINT_KEY = (*ENTRY_KEY, "team_name", "round_number")

WeekendPlan = Callable[[DataFrame, GroupOperations], DataFrame]


def aggregate_stints(laps: DataFrame) -> DataFrame:
    """Aggregate laps into stints, with one row per driver, team, session and round.

    Laps with a null driver are included because they count towards the session and team best times.
    Track temperature is stored as a sum and a count so that downstream averages weight every lap equally.
    """
    return laps.groupBy(*STINT_KEY).agg(
        F.min(nan_to_null("lap_time")).alias("best_lap"),
        *(
            F.min(nan_to_null(sector)).alias(best)
            for sector, best in zip(SECTOR_TIMES, BEST_SECTORS)
        ),
        F.max(nan_to_null("speed_st")).alias("top_speed"),
        *weekends.weather_aggregates(),
    )


def compute_best_laps(laps: DataFrame) -> DataFrame:
    """Return the best lap time per driver and session. Null drivers form one group per session."""
    return laps.groupBy(*ENTRY_KEY).agg(
        F.min(nan_to_null("lap_time")).alias("best_lap")
    )


def apply_per_weekend(
    aggregated: DataFrame, plan: WeekendPlan, laps: DataFrame | None = None
) -> DataFrame:
    """Apply a plan whose steps all operate within a weekend and can therefore share one shuffle.

    ``laps`` is the source of ``aggregated``. Counting its rows is a cheap way to detect skewed weekends.
    """

    def partitioned_plan(rows: DataFrame, groups: GroupOperations) -> DataFrame:
        return plan(groups.pin(groups.gather(rows, WEEKEND_KEY)), groups)

    return apply_by_group_size(aggregated, WEEKEND_KEY, partitioned_plan, sized_by=laps)


def apply_to_stints(
    stint_rows: DataFrame, plan: WeekendPlan, laps: DataFrame | None = None
) -> DataFrame:
    """Apply a plan to stints as in :func:`apply_per_weekend`, adding the ``is_entry`` flag first.

    ``is_entry`` flags the fastest stint per non-null driver and session, which also determines the
    driver's team. Its best sectors and top speed are aggregated over all of the driver's stints in that session.
    """

    def plan_with_entry_flags(rows: DataFrame, groups: GroupOperations) -> DataFrame:
        return plan(groups.pin(_mark_entries(groups.gather(rows, WEEKEND_KEY))), groups)

    return apply_by_group_size(
        stint_rows, WEEKEND_KEY, plan_with_entry_flags, sized_by=laps
    )


def with_leader_gap(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add ``session_best`` and ``delta_to_leader``. The input must still include rows with a null driver."""
    rows = groups.spread(rows, SESSION_KEY, {"session_best": F.min("best_lap")})
    return rows.withColumn("delta_to_leader", F.col("best_lap") - F.col("session_best"))


def with_team_gap(stint_rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add ``team_best`` and ``delta_to_teammate``. The driver is part of the team, so the gap is never negative."""
    team_best = F.min(F.when(F.isnotnull("team_name"), F.col("best_lap")))
    rows = groups.spread(stint_rows, TEAM_SESSION_KEY, {"team_best": team_best})
    return rows.withColumn("delta_to_teammate", F.col("best_lap") - F.col("team_best"))


def with_ideal_gap(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add ``session_ideal`` (the minimum ``ideal_lap`` in the session) and ``theoretical_delta``."""
    rows = groups.spread(rows, SESSION_KEY, {"session_ideal": F.min("ideal_lap")})
    return rows.withColumn(
        "theoretical_delta", F.col("ideal_lap") - F.col("session_ideal")
    )


def with_rank(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Drop rows with a null driver and add ``session_rank``, the dense rank by best lap."""
    return groups.dense_rank(
        rows.filter(F.isnotnull("driver")), SESSION_KEY, "best_lap", "session_rank"
    )


def compute_session_metrics(
    flagged_stints: DataFrame, groups: GroupOperations
) -> DataFrame:
    """Compute all four session metrics per entry as doubles, from stints flagged by :func:`apply_to_stints`."""
    gaps = with_team_gap(
        with_ideal_gap(with_leader_gap(flagged_stints, groups), groups), groups
    )
    return with_rank(gaps.filter("is_entry"), groups).withColumn(
        "session_rank", F.col("session_rank").cast("double")
    )


def filter_qualifying_laps(laps: DataFrame) -> DataFrame:
    return laps.filter(F.col("session_type") == QUALIFYING)


def rank_timed_entries(laps: DataFrame) -> DataFrame:
    """Return ``best_lap`` and ``session_rank`` for each non-null driver who set a time in a session."""
    timed_laps = laps.filter(
        F.isnotnull("driver") & nan_to_null("lap_time").isNotNull()
    )
    return apply_per_weekend(compute_best_laps(timed_laps), with_rank, laps)


def compute_session_ranking(laps: DataFrame) -> DataFrame:
    """Compute each entry's best lap, rank and gap to the fastest lap of the session."""
    ranked = apply_per_weekend(
        compute_best_laps(laps),
        lambda rows, groups: with_rank(with_leader_gap(rows, groups), groups),
        laps,
    )
    return ranked.select(
        *ENTRY_KEY, "best_lap", "session_best", "session_rank", "delta_to_leader"
    )


def compute_teammate_gaps(laps: DataFrame) -> DataFrame:
    """Compute each entry's gap to the team's best lap, using the team from the driver's fastest stint."""
    gaps = apply_to_stints(aggregate_stints(laps), with_team_gap, laps).filter(
        "is_entry"
    )
    return gaps.select(
        *ENTRY_KEY, "team_name", "best_lap", "team_best", "delta_to_teammate"
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compute each entry's ideal lap (the sum of its best sectors) and the gap to the session's best ideal lap."""
    sectors = (
        laps.filter(F.isnotnull("driver"))
        .groupBy(*ENTRY_KEY)
        .agg(
            *(
                F.min(nan_to_null(sector)).alias(best)
                for sector, best in zip(SECTOR_TIMES, BEST_SECTORS)
            )
        )
    )
    return apply_per_weekend(
        sectors.withColumn("ideal_lap", _ideal_lap()), with_ideal_gap, laps
    )


def session_metrics_wide(laps: DataFrame) -> DataFrame:
    """Pivot to one row per driver and weekend with a column per metric and session type. Incomplete rows are kept."""

    def plan(flagged_stints: DataFrame, groups: GroupOperations) -> DataFrame:
        metrics = compute_session_metrics(flagged_stints, groups)
        return metrics.groupBy(*DRIVER_WEEKEND_KEY).agg(
            *pivot_aggregates(SESSION_METRICS, "session_type", SESSION_TYPES)
        )

    return apply_to_stints(aggregate_stints(laps), plan, laps)


def compute_weekend_top_speed(laps: DataFrame) -> DataFrame:
    """Return the maximum speed-trap reading per driver and weekend, across all sessions."""
    driver_laps = laps.filter(F.isnotnull("driver"))
    return driver_laps.groupBy(*DRIVER_WEEKEND_KEY).agg(
        F.max(nan_to_null("speed_st")).alias("max_speed_st")
    )


def fastest_lap_rows(laps: DataFrame) -> DataFrame:
    """Select the row for each entry's fastest lap. All columns act as tiebreakers, so the result is deterministic."""
    detail_cols = (
        *SECTOR_TIMES,
        "compound",
        "tyre_life",
        "fresh_tyre",
        "speed_st",
        "track_temp",
    )
    driver_laps = replace_nan_with_null(
        laps.filter(F.isnotnull("driver")).select(
            *ENTRY_KEY, "team_name", "lap_time", *detail_cols
        )
    )
    # Salt the key with the input partition ID so each split is reduced to its fastest lap before merging.
    repartitioned = repartition_by_row_count(
        driver_laps, *ENTRY_KEY, F.spark_partition_id()
    )
    return top_n_per_group(
        repartitioned,
        ENTRY_KEY,
        [F.asc_nulls_last(name) for name in ("lap_time", "team_name", *detail_cols)],
    )


def enriched_laps(laps: DataFrame) -> DataFrame:
    """Enrich each lap with its driver, team, session and weekend benchmarks.

    The benchmarks are computed per stint, so the lap-level data is joined only once.
    """
    benchmark_cols = (
        "session_best",
        "driver_best",
        "team_best",
        "session_rank",
        "max_speed_st",
        *weekends.FLAG_COLUMNS,
    )

    def plan(rows: DataFrame, groups: GroupOperations) -> DataFrame:
        has_driver = F.isnotnull("driver")
        rows = groups.spread(
            rows,
            ENTRY_KEY,
            {"driver_best": F.min(F.when(has_driver, F.col("best_lap")))},
        )
        rows = groups.spread(
            with_leader_gap(rows, groups), WEEKEND_KEY, weekends.flag_aggregates()
        )
        rows = groups.spread(
            rows,
            DRIVER_WEEKEND_KEY,
            {"max_speed_st": F.max(F.when(has_driver, F.col("top_speed")))},
        )
        rows = groups.dense_rank(
            with_team_gap(rows, groups), SESSION_KEY, "driver_best", "session_rank"
        )
        return rows.select(*STINT_KEY, *benchmark_cols)

    lap_times = laps.select(*STINT_KEY, nan_to_null("lap_time").alias("lap_time"))
    return null_safe_join(
        lap_times, apply_per_weekend(aggregate_stints(laps), plan, laps), STINT_KEY
    ).drop("round_number")


def pole_sitters(laps: DataFrame) -> DataFrame:
    """Return each weekend's fastest qualifier, the number of drivers on that time, and the margin to the next time."""
    rank = F.col("session_rank")
    return (
        rank_timed_entries(filter_qualifying_laps(laps))
        .groupBy(*WEEKEND_KEY)
        .agg(
            F.min(F.when(rank == 1, F.col("driver"))).alias("pole_driver"),
            F.min("best_lap").alias("pole_time"),
            F.count_if(rank == 1).alias("pole_count"),
            (F.min(F.when(rank == 2, F.col("best_lap"))) - F.min("best_lap")).alias(
                "margin"
            ),
            F.count("*").alias("drivers"),
        )
    )


def _mark_entries(stint_rows: DataFrame) -> DataFrame:
    has_driver = F.isnotnull("driver")
    # Stints with a null driver belong to no entry. Salt them by team to avoid one skewed window partition.
    salted = stint_rows.withColumn("_apart", F.when(~has_driver, F.col("team_name")))
    entry_window = Window.partitionBy(*ENTRY_KEY, "_apart")
    rank_window = entry_window.orderBy(
        F.asc_nulls_last("best_lap"), F.asc_nulls_last("team_name")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_stints = salted.withColumns(
        {
            "is_entry": has_driver & (F.row_number().over(rank_window) == 1),
            **{best: F.min(best).over(unbounded_window) for best in BEST_SECTORS},
            "top_speed": F.max("top_speed").over(unbounded_window),
        }
    )
    return flagged_stints.withColumn(
        "ideal_lap", F.when(has_driver, _ideal_lap())
    ).drop("_apart")


def _ideal_lap() -> Column:
    return F.expr(" + ".join(BEST_SECTORS))
