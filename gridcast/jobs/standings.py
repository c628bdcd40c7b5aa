"""Jobs that load the driver and team standings tables from the responses in the standings feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.plans import standings_feed
from gridcast.plans.standings_feed import Championship
from gridcast.racing import DEFAULT_SEASONS, SEASON_KEY
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import FEED, STORED, Warehouse


def import_standings(
    inputs: Inputs, warehouse: Warehouse, championship: Championship
) -> None:
    """Bootstrap a standings table from the input table of the same name."""
    warehouse.table(championship.table).replace(
        inputs.table(championship.table).withColumn("origin", F.lit(STORED))
    )


def load_standings(
    inputs: Inputs,
    warehouse: Warehouse,
    championship: Championship,
    seasons: Sequence[int] = DEFAULT_SEASONS,
) -> None:
    """Overwrite a standings table with the feed's valid rounds, and record the rest in ``skipped_<kind>_rounds``.

    The existing table is preserved if no round is loaded.
    """
    rounds = _get_requested_rounds(inputs, championship, seasons)
    skipped_rounds = standings_feed.build_load_report(rounds).filter(
        F.col("status") != standings_feed.LOADED
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(championship.table).replace(
            _rows(rounds, championship), keep_if_empty=True
        ),
        lambda: warehouse.table(championship.skipped_table).replace(skipped_rounds),
    )


def upsert_standings(
    inputs: Inputs,
    warehouse: Warehouse,
    championship: Championship,
    seasons: Sequence[int] = DEFAULT_SEASONS,
) -> DataFrame:
    """Insert new rounds and fully replace amended ones. Returns the keys of the incoming rounds.

    A failed, empty or malformed response produces no rows, so it never deletes existing data.
    """
    incoming = _rows(_get_requested_rounds(inputs, championship, seasons), championship)
    return warehouse.table(championship.table).upsert(
        incoming, [*SEASON_KEY, "round_after"]
    )


def _get_requested_rounds(
    inputs: Inputs, championship: Championship, seasons: Sequence[int]
) -> DataFrame:
    matches_kind = F.col("kind") == championship.kind
    schedule, feed = inputs.tables("event_schedule", "standings_feed")
    return standings_feed.get_requested_rounds(
        schedule, feed.filter(matches_kind), seasons
    ).filter(matches_kind)


def _rows(rounds: DataFrame, championship: Championship) -> DataFrame:
    return standings_feed.build_standings_rows(rounds, championship).withColumn(
        "origin", F.lit(FEED)
    )
