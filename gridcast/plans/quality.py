"""Data quality checks that validate the stored tables against the assumptions of the feature build."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.statistics import has_multiple_values
from gridcast.functions.values import flag, nan_to_null, replace_nan_with_null
from gridcast.operators.groups import repartition_by_row_count
from gridcast.operators.joins import anti_join
from gridcast.operators.reshape import union_all
from gridcast.plans.standings_feed import CHAMPIONSHIPS, KINDS
from gridcast.racing import ENTRY_KEY, SEASON_KEY, WEEKEND_KEY


def union_standings(
    driver_standings: DataFrame, constructor_standings: DataFrame
) -> DataFrame:
    """Union both standings tables, with ``kind`` identifying the source and ``competitor`` the driver or team."""
    return union_all(
        standings.select(F.lit(championship.kind).alias("kind"), "*").withColumnRenamed(
            championship.competitor, "competitor"
        )
        for championship, standings in zip(
            CHAMPIONSHIPS, (driver_standings, constructor_standings)
        )
    )


def validate_laps(laps: DataFrame) -> DataFrame:
    """Check each weekend for missing names and times, duplicate rows, multi-team drivers and inconsistent rounds."""
    stints = laps.groupBy(*ENTRY_KEY, "team_name").agg(
        F.count("*").alias("laps"), F.count(nan_to_null("lap_time")).alias("timed")
    )
    lap_count = F.col("laps")
    entries = stints.groupBy(*ENTRY_KEY).agg(
        F.sum(lap_count).alias("laps"),
        F.sum(lap_count * flag(F.isnull("driver"))).alias("missing_driver"),
        F.sum(lap_count * flag(F.isnull("team_name"))).alias("missing_team"),
        F.sum(lap_count - F.col("timed")).alias("missing_time"),
        (F.isnotnull("driver") & (F.count("team_name") > 1)).alias("mixed_teams"),
    )
    count_cols = ("laps", "missing_driver", "missing_team", "missing_time")
    weekend_counts = entries.groupBy(*WEEKEND_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_if("mixed_teams").alias("mixed_team_entries"),
    )
    # The hash only co-locates duplicates in one partition; deduplication still compares every column.
    hashed = replace_nan_with_null(laps).withColumn("_row_hash", F.xxhash64("*"))
    distinct_counts = (
        repartition_by_row_count(hashed, "_row_hash")
        .distinct()
        .groupBy(*WEEKEND_KEY)
        .agg(
            F.count("*").alias("distinct_rows"),
            F.count_distinct("round_number").alias("round_count"),
        )
    )
    max_violation_count = F.greatest(
        "missing_driver", "missing_team", "repeated_rows", "mixed_team_entries"
    )
    return (
        weekend_counts.join(distinct_counts, list(WEEKEND_KEY))
        .withColumn("repeated_rows", lap_count - F.col("distinct_rows"))
        .select(
            *WEEKEND_KEY,
            *count_cols,
            "repeated_rows",
            "mixed_team_entries",
            "round_count",
        )
        .withColumn("valid", (F.col("round_count") == 1) & (max_violation_count == 0))
    )


def validate_standings(
    driver_standings: DataFrame, constructor_standings: DataFrame
) -> DataFrame:
    """Return standings keys with a null competitor, duplicate rows, or conflicting, missing or decreasing points."""
    points = F.col("points")
    key_stats = (
        union_standings(driver_standings, constructor_standings)
        .withColumn("points", nan_to_null("points"))
        .groupBy("kind", *SEASON_KEY, "round_after", "competitor")
        .agg(
            F.count("*").alias("row_count"),
            F.max(points).alias("points"),
            F.count(points).alias("with_points"),
            has_multiple_values("points").alias("points_vary"),
        )
    )
    competitor_window = Window.partitionBy("kind", *SEASON_KEY, "competitor").orderBy(
        "round_after"
    )
    points_decreased = F.isnotnull("competitor") & (
        points < F.lag(points).over(competitor_window)
    )
    flags = {
        "missing_name": F.isnull("competitor"),
        "repeated_key": F.col("row_count") > 1,
        "conflicting_points": F.col("points_vary").eqNullSafe(True),
        "missing_points": F.col("with_points") < F.col("row_count"),
        "points_fell": points_decreased.eqNullSafe(True),
    }
    return (
        key_stats.withColumns(flags)
        .filter(reduce(or_, map(F.col, flags)))
        .drop("with_points", "points_vary")
    )


def find_unmapped_names(
    laps: DataFrame, track_types: DataFrame, team_slugs: DataFrame
) -> DataFrame:
    """Find event and team names missing from the lookup tables, and report how much data they affect."""

    def find_unmatched(lookup: DataFrame, column: str, kind: str) -> DataFrame:
        lap_counts = (
            laps.filter(F.isnotnull(column)).groupBy(column, *SEASON_KEY).count()
        )
        unmatched = anti_join(lap_counts, lookup, [column])
        return unmatched.withColumnRenamed(column, "unmapped_name").withColumn(
            "kind", F.lit(kind)
        )

    unmapped = find_unmatched(track_types, "event_name", "event").unionByName(
        find_unmatched(team_slugs, "team_name", "team")
    )
    return unmapped.groupBy("kind", "unmapped_name").agg(
        F.sum("count").alias("laps"),
        F.count_distinct("series_id").alias("series_count"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def check_round_alignment(
    laps: DataFrame, driver_standings: DataFrame, constructor_standings: DataFrame
) -> DataFrame:
    """Return each round's ordinal in the three tables and the standings round used for its momentum features.

    ``leaks`` flags data leakage: a missing standings round gives a weekend points from its own round or a later one.
    """
    standings_rounds = union_standings(driver_standings, constructor_standings).select(
        *SEASON_KEY, F.col("round_after").alias("round_number"), "kind"
    )
    tables = ("lap", *KINDS)
    rounds = (
        standings_rounds.unionByName(
            laps.select(*SEASON_KEY, "round_number", F.lit("lap").alias("kind"))
        )
        .groupBy(*SEASON_KEY, "round_number")
        .agg(
            *(
                F.max(F.when(F.col("kind") == table, F.col("round_number"))).alias(
                    table
                )
                for table in tables
            )
        )
    )
    season_window = Window.partitionBy(*SEASON_KEY).orderBy("round_number")
    unbounded_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordinals = {
        f"{table}_ordinal": F.when(
            F.isnotnull(table), F.count(table).over(season_window).cast("int")
        )
        for table in tables
    }
    source_rounds = {
        f"{kind}_source_round": F.get(
            F.sort_array(F.collect_list(kind).over(unbounded_window)),
            F.col("lap_ordinal") - 2,
        )
        for kind in KINDS
    }
    has_leakage = (F.greatest(*source_rounds) >= F.col("round_number")).eqNullSafe(True)
    return (
        rounds.withColumns(ordinals)
        .withColumns(source_rounds)
        .withColumn("leaks", has_leakage)
        .drop(*tables)
    )
