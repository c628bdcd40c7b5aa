"""Streaming ingestion of standings responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.plans import standings_feed
from gridcast.plans.standings_feed import CHAMPIONSHIP_KEY
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse


def keep_current_standings(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each championship's latest valid standings in ``current_standings``.

    The latest response for every round is retained, because a correction can invalidate the most recent round and
    force a fallback to an earlier one.
    """
    state = warehouse.private("current_standings")
    responses_table = state.table("standings_answers")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        championships = materialize_distinct_keys(batch_df, CHAMPIONSHIP_KEY)
        latest_responses = responses_table.merge(
            batch_df, CHAMPIONSHIP_KEY, championships, standings_feed.latest_answers
        )
        current_standings = standings_feed.get_current_standings(latest_responses)
        warehouse.table("current_standings").replace_units(
            current_standings, CHAMPIONSHIP_KEY, championships
        )

    successful_responses = standings_feed.parse_responses(
        inputs.stream("standings_feed")
    ).filter(F.isnotnull("response_id"))
    return start(successful_responses, state, process_batch, every)
