"""Points momentum: the rolling sum of a driver's or team's points over the rounds just before a weekend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.values import nan_to_null
from gridcast.operators.history import (
    asof_join,
    dense_period_rank,
    diff_running_total,
    rolling,
)
from gridcast.operators.joins import null_safe_join, join_previous_period
from gridcast.plans.weekends import compute_weekend_rounds
from gridcast.racing import (
    DRIVER_KEY,
    DRIVER_WEEKEND_KEY,
    RECENT_RESULT_COUNT,
    SEASON_KEY,
    SERIES_KEY,
    WEEKEND_KEY,
)


def compute_round_ordinals(
    df: DataFrame, round_column: str, output_column: str = "clean_round"
) -> DataFrame:
    """Dense-rank the distinct rounds of each season from 1, so that a cancelled round leaves no gap."""
    return (
        df.select(*SEASON_KEY, round_column)
        .distinct()
        .withColumn(output_column, dense_period_rank(SEASON_KEY, round_column))
    )


def compute_round_points(standings: DataFrame, competitor_column: str) -> DataFrame:
    """Convert cumulative standings to points per round and their rolling sum over the last three listed rounds."""
    with_ordinals = null_safe_join(
        standings,
        compute_round_ordinals(standings, "round_after"),
        [*SEASON_KEY, "round_after"],
    )
    return _compute_rolling_points(
        with_ordinals, competitor_column, "clean_round"
    ).select(
        *SEASON_KEY,
        "round_after",
        competitor_column,
        "clean_round",
        "points",
        "points_in_round",
        "points_last_3",
    )


def with_driver_points(df: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Add ``driver_points_last_3``: the momentum after the ordinal before ``clean_round``, or 0 if there is none.

    Laps and standings are numbered separately, so a round that only one of them lacks shifts the rest of the
    season. :func:`gridcast.plans.quality.round_alignment` shows where that happens.

    A driver's whole history, which the calendar bounds, is joined as one map. Rows that are already partitioned by
    driver thus stay where they are.
    """
    map_entry = F.struct(F.array("season", F.col("clean_round") + 1), "points_last_3")
    by_driver = compute_round_points(driver_standings, "driver").groupBy(*DRIVER_KEY)
    history_maps = by_driver.agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("career")
    )
    points = F.coalesce(F.col("career")[F.array("season", "clean_round")], F.lit(0.0))
    return df.join(history_maps, list(DRIVER_KEY), "left").select(
        *df.columns, points.alias("driver_points_last_3")
    )


def with_team_points(
    df: DataFrame, constructor_standings: DataFrame, team_slugs: DataFrame
) -> DataFrame:
    """Add ``team_slug`` and ``team_points_last_3``, matching rounds as in :func:`with_driver_points`.

    Laps identify a team by its full name, while the standings use its slug.
    """
    with_slugs = null_safe_join(df, team_slugs, ["team_name"])
    output_column = "team_points_last_3"
    history = compute_round_points(constructor_standings, "team_slug").select(
        *SEASON_KEY,
        "team_slug",
        "clean_round",
        F.col("points_last_3").alias(output_column),
    )
    return join_previous_period(
        with_slugs, history, [*SEASON_KEY, "team_slug"], "clean_round"
    ).fillna({output_column: 0.0})


def with_driver_points_asof(df: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Add ``source_round`` and ``driver_points_last_3`` from the latest standings before ``round_number``."""
    return _with_points_asof(df, driver_standings, "driver", "driver_points_last_3")


def compute_driver_momentum(laps: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Compute momentum per driver and weekend, joining on the round ordinal."""
    return with_driver_points(
        _get_competitor_weekends(laps, "driver").drop("round_number"), driver_standings
    )


def compute_team_momentum(
    laps: DataFrame, constructor_standings: DataFrame, team_slugs: DataFrame
) -> DataFrame:
    """Compute momentum per team and weekend, joining on the round ordinal."""
    teams = with_team_points(
        _get_competitor_weekends(laps, "team_name"), constructor_standings, team_slugs
    )
    return teams.select(
        *WEEKEND_KEY, "team_name", "team_slug", "clean_round", "team_points_last_3"
    )


def compute_driver_momentum_asof(
    laps: DataFrame, driver_standings: DataFrame
) -> DataFrame:
    """Compute momentum per driver and weekend. An as-of join on round number prevents leakage from that weekend."""
    drivers = _get_competitor_weekends(laps, "driver").select(
        *DRIVER_WEEKEND_KEY, "round_number"
    )
    return with_driver_points_asof(drivers, driver_standings)


def compute_team_momentum_asof(
    laps: DataFrame, constructor_standings: DataFrame, team_slugs: DataFrame
) -> DataFrame:
    """Compute momentum per team and weekend. An as-of join on round number prevents leakage from that weekend."""
    teams = null_safe_join(
        _get_competitor_weekends(laps, "team_name"), team_slugs, ["team_name"]
    )
    teams = teams.select(*WEEKEND_KEY, "team_name", "team_slug", "round_number")
    # Teams missing from the lookup have a null slug and no history. Exclude them from the as-of join,
    # which would sort them together under one null key.
    matched = _with_points_asof(
        teams.filter(F.isnotnull("team_slug")),
        constructor_standings,
        "team_slug",
        "team_points_last_3",
    )
    unmatched = teams.filter(F.isnull("team_slug")).withColumn(
        "team_points_last_3", F.lit(0.0)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _compute_rolling_points(
    standings: DataFrame, competitor_column: str, *extra_group_columns: str
) -> DataFrame:
    window = Window.partitionBy(*SEASON_KEY, competitor_column).orderBy("round_after")
    return (
        standings.filter(F.isnotnull(competitor_column))
        .repartition(*SERIES_KEY, competitor_column)
        .groupBy(*SEASON_KEY, "round_after", competitor_column, *extra_group_columns)
        .agg(F.max(nan_to_null("points")).alias("points"))
        .withColumn("points_in_round", diff_running_total("points", window))
        .withColumn(
            "points_last_3",
            rolling(F.sum("points_in_round"), window, RECENT_RESULT_COUNT),
        )
    )


def _get_competitor_weekends(laps: DataFrame, competitor_column: str) -> DataFrame:
    competitor_weekends = (
        laps.filter(F.isnotnull(competitor_column))
        .select(*WEEKEND_KEY, competitor_column)
        .distinct()
    )
    return null_safe_join(
        competitor_weekends, compute_weekend_rounds(laps), WEEKEND_KEY
    )


def _with_points_asof(
    df: DataFrame, standings: DataFrame, competitor_column: str, output_column: str
) -> DataFrame:
    history = _compute_rolling_points(standings, competitor_column).select(
        *SEASON_KEY,
        competitor_column,
        F.col("round_after").alias("round_number"),
        F.col("round_after").alias("source_round"),
        F.col("points_last_3").alias(output_column),
    )
    return asof_join(
        df, history, [*SEASON_KEY, competitor_column], "round_number"
    ).fillna({output_column: 0.0})
