"""The wide modelling table: one row per driver, team and weekend."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.groups import GroupOperations
from gridcast.operators.joins import null_safe_join
from gridcast.operators.reshape import pivot_aggregates
from gridcast.plans import form, momentum, pace, weekends
from gridcast.racing import (
    DRIVER_KEY,
    FEATURE_KEY,
    QUALIFYING,
    SESSION_TYPES,
    WEEKEND_KEY,
)
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs

FEATURE_TABLE_TYPES = {
    "series_id": "bigint",
    "driver": "string",
    "team_name": "string",
    "season": "int",
    "event_name": "string",
    "is_sprint": "int",
    "recent_q_form": "double",
    "driver_points_last_3": "double",
    "team_points_last_3": "double",
    "weekend_rain_flag": "int",
    "avg_pre_quali_temp": "double",
    "max_speed_st": "double",
    **dict.fromkeys(weekends.TRACK_COLUMNS, "int"),
    **dict.fromkeys(pace.SESSION_COLUMNS, "double"),
    "q_rank_last_year": "double",
    "q_delta_last_year": "double",
}


@dataclass(frozen=True)
class FeatureSources:
    """The stored tables and lookups that features are built from."""

    laps: DataFrame
    driver_standings: DataFrame
    constructor_standings: DataFrame
    track_types: DataFrame
    team_slugs: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "FeatureSources":
        return cls(
            *inputs.tables(
                "raw_laps",
                "driver_standings",
                "constructor_standings",
                "track_types",
                "team_slugs",
            )
        )


def feature_table(
    sources: FeatureSources, *, keep_incomplete: bool = False
) -> DataFrame:
    """Combine session pace, weekend conditions, points momentum and qualifying history into one wide table.

    Rows missing a team, form, temperature, top speed or all session metrics are dropped unless
    ``keep_incomplete`` is set. This removes debuts and weekends without a qualifying entry, but those rows
    still contribute to all ranks and history features.
    """
    df = _build_lap_features(sources.laps)
    if not keep_incomplete:
        df = df.filter(~reduce(or_, _missing_feature_conditions().values()))
    df = momentum.with_driver_points(df, sources.driver_standings)
    df = momentum.with_team_points(
        df, sources.constructor_standings, sources.team_slugs
    )
    return weekends.with_track_flags(df, sources.track_types).select(
        *FEATURE_TABLE_TYPES
    )


def preview_features(features: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of a feature table, ordered by its key columns."""
    return features.orderBy(
        *(name for name in features.columns if name in FEATURE_KEY)
    ).limit(num_rows)


def find_dropped_feature_rows(laps: DataFrame) -> DataFrame:
    """Return the rows that :func:`feature_table` drops, with a flag per reason and one for pole sitters."""
    missing_conditions = _missing_feature_conditions()
    dropped = _build_lap_features(laps).filter(reduce(or_, missing_conditions.values()))
    return dropped.select(
        *FEATURE_KEY,
        *(
            is_missing.alias(reason)
            for reason, is_missing in missing_conditions.items()
        ),
        F.col("session_rank_q").eqNullSafe(1).alias("was_pole"),
    )


def _build_lap_features(laps: DataFrame) -> DataFrame:
    """Build the features that depend only on laps. One column-pruned scan gives both weekend sizes and aggregates."""
    sessions = materialize(weekends.compute_session_totals(laps), "sessions")
    df = pace.apply_to_stints(
        pace.aggregate_stints(laps), _aggregate_weekend_features, sessions
    )
    return _with_history_features(
        null_safe_join(df, weekends.summarize_weekends(sessions), WEEKEND_KEY)
    )


def _aggregate_weekend_features(
    stints: DataFrame, groups: GroupOperations
) -> DataFrame:
    entries = pace.compute_session_metrics(stints, groups)
    return entries.groupBy(*FEATURE_KEY).agg(
        *pivot_aggregates(pace.SESSION_METRICS, "session_type", SESSION_TYPES),
        F.max("top_speed").alias("top_speed"),
        F.max(F.col("session_type") == QUALIFYING).alias("qualified"),
    )


def _with_history_features(df: DataFrame) -> DataFrame:
    """Add features derived from a driver's other rows. All windows and the later points join share one shuffle.

    A driver who changed teams during a weekend has several rows, of which at most one holds the qualifying
    entry. Form and top speed are driver-level features, so they are propagated to all of those rows.
    """
    entry_form = F.when(
        F.col("qualified"),
        form.mean_recent_rank("session_rank_q", form.career_window("qualified")),
    )
    by_driver = df.repartition(*DRIVER_KEY)
    return by_driver.withColumn("entry_form", entry_form).withColumns(
        {
            "recent_q_form": form.lag_at_same_event("entry_form", seasons_ago=0),
            "max_speed_st": form.lag_at_same_event("top_speed", seasons_ago=0),
            "q_rank_last_year": form.lag_at_same_event("session_rank_q", seasons_ago=1),
            "q_delta_last_year": form.lag_at_same_event(
                "delta_to_leader_q", seasons_ago=1
            ),
        }
    )


def _missing_feature_conditions() -> dict[str, Column]:
    return {
        "no_team": F.isnull("team_name"),
        "no_form": F.isnull("recent_q_form"),
        "no_temperature": F.isnull("avg_pre_quali_temp"),
        "no_speed": F.isnull("max_speed_st"),
        "no_metrics": F.coalesce(*pace.SESSION_COLUMNS).isNull(),
    }
