"""Teammate analysis: connected components of comparable drivers and car-adjusted pace ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.components import connected_components
from gridcast.operators.effects import fit_subject_effects
from gridcast.operators.groups import GroupOperations
from gridcast.plans import pace
from gridcast.racing import DRIVER_KEY, SESSION_KEY, WEEKEND_KEY

# Regularization strength: shrinks each effect towards zero, equivalent to this many average qualifying results.
DEFAULT_PENALTY = 5.0


def compute_driver_pace_ratings(
    laps: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute a pace index per driver, where 100 is the field average and 99 is one percent faster in the same car.

    Each qualifying time, as a percentage deviation from the session mean, is modelled as a driver effect
    plus a car effect for that team and season.
    """

    def plan(stints: DataFrame, groups: GroupOperations) -> DataFrame:
        valid_entries = stints.filter(
            "is_entry AND team_name IS NOT NULL AND best_lap > 0"
        )
        return groups.spread(
            valid_entries, SESSION_KEY, {"field_mean": F.avg("best_lap")}
        )

    qualifying_laps = pace.filter_qualifying_laps(laps)
    observations = pace.apply_to_stints(
        pace.aggregate_stints(qualifying_laps), plan, qualifying_laps
    ).select(
        *DRIVER_KEY,
        F.concat_ws(" ", "season", "team_name").alias("car"),
        (100 * (F.col("best_lap") / F.col("field_mean") - 1)).alias("off_mean"),
    )
    effects = fit_subject_effects(
        observations, "series_id", "driver", "car", "off_mean", penalty
    )
    return effects.select(
        *DRIVER_KEY,
        F.col("observations").alias("qualifyings"),
        (100 + F.col("effect")).alias("pace_index"),
    )


def teammate_components(laps: DataFrame) -> DataFrame:
    """Assign each qualifying driver to a connected component of the series' teammate graph.

    Each driver is linked to the team's alphabetically first driver. This yields the same components as
    linking all pairs, with only one edge per driver.
    """

    def plan(lineups: DataFrame, groups: GroupOperations) -> DataFrame:
        rows = groups.spread(
            lineups, [*WEEKEND_KEY, "team_name"], {"first_driver": F.min("driver")}
        )
        teammate = F.when(F.isnotnull("team_name"), F.col("first_driver")).otherwise(
            F.col("driver")
        )
        return rows.select(*DRIVER_KEY, teammate.alias("teammate"))

    qualifying_laps = pace.filter_qualifying_laps(laps)
    lineups = (
        qualifying_laps.filter(F.isnotnull("driver"))
        .select(*WEEKEND_KEY, "team_name", "driver")
        .distinct()
    )
    components = connected_components(
        pace.apply_per_weekend(lineups, plan, qualifying_laps),
        "series_id",
        "driver",
        "teammate",
    )
    return components.withColumnsRenamed(
        {"component": "group_driver", "component_size": "group_size"}
    )
