"""Building the stored feature table, and keeping it current as the feeds deliver more."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.jobs import laps, standings
from gridcast.operators.joins import semi_join
from gridcast.operators.reshape import union_all
from gridcast.plans.features import FeatureSources, feature_table
from gridcast.plans.standings_feed import CHAMPIONSHIPS
from gridcast.racing import DEFAULT_SEASONS, FEATURE_KEY, QUICK_LAP_PERCENT, SERIES_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.warehouse import Warehouse

_FACT_TABLES = ("raw_laps", "driver_standings", "constructor_standings")
_LOOKUPS = ("track_types", "team_slugs")


def import_history(inputs: Inputs, warehouse: Warehouse) -> None:
    """Start a warehouse from stored laps and standings: copy the three tables and build their features."""
    run_concurrently(
        warehouse.spark,
        lambda: laps.import_laps(inputs.table("raw_laps"), warehouse),
        *(
            partial(standings.import_standings, inputs, warehouse, championship)
            for championship in CHAMPIONSHIPS
        ),
        lambda: warehouse.table("features").replace(
            feature_table(FeatureSources.read(inputs))
        ),
    )


def build_features(inputs: Inputs, warehouse: Warehouse) -> None:
    """Replace ``features`` with the features of the warehouse's laps and standings. The inputs supply the lookups."""
    sources = FeatureSources(
        *(warehouse.table(name).read() for name in _FACT_TABLES),
        *inputs.tables(*_LOOKUPS),
    )
    warehouse.table("features").replace(feature_table(sources))


def refresh_features(
    inputs: Inputs,
    warehouse: Warehouse,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> None:
    """Merge the feeds into the laps and standings, then insert, update and delete the feature rows that follow."""
    merged = run_concurrently(
        warehouse.spark,
        partial(laps.upsert_sessions, inputs, warehouse, seasons, percent),
        *(
            partial(standings.upsert_standings, inputs, warehouse, kind, seasons)
            for kind in CHAMPIONSHIPS
        ),
    )
    refresh_series(
        inputs,
        warehouse,
        materialize_distinct_keys(
            union_all(units.select(*SERIES_KEY) for units in merged), SERIES_KEY
        ),
    )


def refresh_series(inputs: Inputs, warehouse: Warehouse, series: DataFrame) -> None:
    """Bring the features of some series in line with the warehouse's laps and standings.

    A retimed qualifying changes its rivals' ranks and, through their form, later seasons; but nothing reaches
    beyond its series. So these series are built again, and only rows that came out differently are written.
    """
    facts = run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.table(name).read_units, series, SERIES_KEY)
            for name in _FACT_TABLES
        ),
    )
    fresh = materialize(
        feature_table(FeatureSources(*facts, *inputs.tables(*_LOOKUPS))), "features"
    )

    stored = warehouse.table("features")
    changed = materialize(
        _find_changed_keys(stored.read_units(series, SERIES_KEY), fresh), "changed"
    )
    stored.replace_units(semi_join(fresh, changed, FEATURE_KEY), FEATURE_KEY, changed)


def _find_changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """The keys whose row is in only one of the two tables, or differs between them.

    Equal rows come from different files, so grouping them before the shuffle would fill memory and merge nothing.
    """
    sightings = (
        old.unionByName(new).repartition(*FEATURE_KEY).groupBy(*old.columns).count()
    )
    return sightings.filter(F.col("count") == 1).select(*FEATURE_KEY).distinct()
