"""Summaries of the stored laps for analysts: seasons, practice versus qualifying, tyres and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.statistics import correlation, approx_quantiles
from gridcast.functions.values import nan_to_null, replace_nan_with_null
from gridcast.operators.groups import GroupOperations
from gridcast.plans import pace, weekends
from gridcast.racing import (
    DRIVER_KEY,
    DRIVER_WEEKEND_KEY,
    ENTRY_KEY,
    PRACTICE_SESSIONS,
    QUALIFYING,
    SEASON_KEY,
    TEAM_SESSION_KEY,
)

# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def driver_season_summary(laps: DataFrame) -> DataFrame:
    """Summarize qualifying per driver and season: poles, mean rank, median gap to pole and teammate head-to-heads."""

    def rank_with_team_stats(stints: DataFrame, groups: GroupOperations) -> DataFrame:
        timed_entries = pace.with_leader_gap(stints, groups).filter(
            "is_entry AND best_lap IS NOT NULL"
        )
        df = groups.spread(
            timed_entries,
            [*TEAM_SESSION_KEY, "best_lap"],
            {"on_same_time": F.count("*")},
        )
        df = groups.spread(
            df,
            TEAM_SESSION_KEY,
            {"team_size": F.count("*"), "team_best": F.min("best_lap")},
        )
        return pace.with_rank(df, groups)

    qualifying = pace.filter_qualifying_laps(laps)
    rank = F.col("session_rank")
    has_teammate = F.isnotnull("team_name") & (F.col("team_size") > 1)
    beats_teammates = (F.col("best_lap") == F.col("team_best")) & (
        F.col("on_same_time") == 1
    )
    return (
        pace.apply_to_stints(
            pace.aggregate_stints(qualifying), rank_with_team_stats, qualifying
        )
        .groupBy(*SEASON_KEY, "driver")
        .agg(
            F.count("*").alias("qualifyings"),
            F.count_if(rank == 1).alias("poles"),
            F.count_if(rank <= 3).alias("top3"),
            F.avg(rank).alias("mean_rank"),
            F.median("delta_to_leader").alias("median_gap"),
            F.count_if(has_teammate).alias("duels"),
            F.count_if(has_teammate & beats_teammates).alias("duels_won"),
        )
    )


def compute_practice_qualifying_agreement(laps: DataFrame) -> DataFrame:
    """Measure how well session ranks predict the same weekend's qualifying ranks, per series and session type."""
    rank = F.col("session_rank")
    q_rank = F.col("q_rank")
    is_qualifying = F.col("session_type") == QUALIFYING
    weekend = F.struct("season", "event_name")
    return (
        pace.rank_timed_entries(laps)
        .withColumn(
            "q_rank",
            F.max(F.when(is_qualifying, rank)).over(
                Window.partitionBy(*DRIVER_WEEKEND_KEY)
            ),
        )
        .filter(~is_qualifying & q_rank.isNotNull())
        .groupBy("series_id", "session_type")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct(weekend).alias("weekends"),
            F.count_distinct(F.when((rank == 1) & (q_rank == 1), weekend)).alias(
                "leader_on_pole"
            ),
            F.avg(F.abs(rank - q_rank)).alias("mean_rank_change"),
            correlation("session_rank", "q_rank").alias("correlation"),
        )
    )


def compute_tyre_pace(laps: DataFrame, track_types: DataFrame) -> DataFrame:
    """Compute the mean lap time loss and its regression slope on tyre age, per track type and compound.

    Loss is measured against the driver's best lap of the practice session. It is derived from aggregates per
    driver, session and compound rather than per lap, so only those aggregates are shuffled.
    """
    lap_time = F.col("lap_time")
    tyre_age = F.col("tyre_life")
    lap_count = F.col("laps")
    practice = replace_nan_with_null(
        laps.select(*ENTRY_KEY, "compound", "lap_time", "tyre_life")
    ).filter(
        F.col("session_type").isin(*PRACTICE_SESSIONS)
        & F.isnotnull("driver")
        & lap_time.isNotNull()
    )
    run_stats = (
        practice.groupBy(*ENTRY_KEY, "compound")
        .agg(
            F.min(lap_time).alias("best_on_compound"),
            F.count(tyre_age).alias("laps"),
            F.avg(F.when(tyre_age.isNotNull(), lap_time)).alias("mean_time"),
            F.avg(tyre_age).alias("mean_age"),
            F.var_pop(tyre_age).alias("age_variance"),
            F.covar_pop(tyre_age, lap_time).alias("covariance"),
            F.min(tyre_age).alias("min_age"),
            F.max(tyre_age).alias("max_age"),
        )
        .withColumn(
            "best_lap", F.min("best_on_compound").over(Window.partitionBy(*ENTRY_KEY))
        )
        .filter(F.isnotnull("compound") & (lap_count > 0))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * lap_count) / F.sum(lap_count)

    run_loss = F.greatest(F.col("mean_time") - F.col("best_lap"), F.lit(0.0))
    run_age = F.col("mean_age")
    covariance = weighted_mean(
        F.col("covariance") + run_age * run_loss
    ) - weighted_mean(run_age) * weighted_mean(run_loss)
    variance = weighted_mean(F.col("age_variance") + run_age * run_age) - weighted_mean(
        run_age
    ) * weighted_mean(run_age)
    return (
        weekends.with_track_label(run_stats, track_types)
        .groupBy("track_type", "compound")
        .agg(
            F.sum(lap_count).alias("laps"),
            weighted_mean(run_loss).alias("mean_loss"),
            weighted_mean(run_age).alias("mean_tyre_life"),
            F.when(
                F.min("min_age") < F.max("max_age"), F.try_divide(covariance, variance)
            ).alias("loss_per_lap"),
        )
    )


def compute_lap_time_quantiles(laps: DataFrame) -> DataFrame:
    """Compute the best lap and approximate p10, p50 and p90 per event and session type, over all series and seasons."""
    return (
        laps.filter(nan_to_null("lap_time").isNotNull())
        .groupBy("event_name", "session_type")
        .agg(
            F.count("*").alias("laps"),
            F.min("lap_time").alias("best_lap"),
            *approx_quantiles("lap_time", (10, 50, 90)),
        )
    )


def estimate_participation(laps: DataFrame, track_types: DataFrame) -> DataFrame:
    """Count laps and estimate distinct drivers and entries per season and track type, with rollup subtotals.

    Only fixed-size HyperLogLog sketches are shuffled. Subtotals merge the sketches of the finest grain.
    """
    distinct_keys = {"drivers": DRIVER_KEY, "entries": ENTRY_KEY}
    labelled = weekends.with_track_label(laps, track_types)
    sketches = labelled.groupBy("season", "track_type").agg(
        F.count("*").alias("laps"),
        *(
            F.hll_sketch_agg(
                F.when(F.isnotnull("driver"), F.xxhash64(*key)), _SKETCH_BITS
            ).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    return sketches.rollup("season", "track_type").agg(
        F.sum("laps").alias("laps"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    )
