"""Stream that computes qualifying form from the live lap feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators.groups import GroupOperations
from gridcast.operators.joins import null_safe_join
from gridcast.plans import form, lap_feed, pace
from gridcast.racing import DRIVER_KEY, DRIVER_WEEKEND_KEY, WEEKEND_KEY
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse


def keep_current_form(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each driver's form ahead of their next qualifying session in ``current_form``.

    A late-arriving lap can change a past weekend's ranking, so form is recomputed for every driver in that weekend.
    """
    state = warehouse.private("current_form")
    ranks_table = state.table("qualifying_ranks")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        best_laps = batch_df.groupBy(*DRIVER_WEEKEND_KEY).agg(
            F.min("lap_time_ms").alias("best_lap_ms")
        )
        scheduled = null_safe_join(
            best_laps,
            lap_feed.get_scheduled_weekends(inputs.table("event_schedule")),
            WEEKEND_KEY,
            "inner",
        )
        reranked = ranks_table.merge(
            scheduled,
            WEEKEND_KEY,
            materialize_distinct_keys(batch_df, WEEKEND_KEY),
            _rank_weekends,
        )
        drivers = materialize_distinct_keys(reranked, DRIVER_KEY)
        current_form = form.compute_current_form(
            ranks_table.read_units(drivers, DRIVER_KEY)
        )
        warehouse.table("current_form").replace_units(current_form, DRIVER_KEY, drivers)

    laps = pace.filter_qualifying_laps(inputs.stream("lap_feed")).select(
        *DRIVER_WEEKEND_KEY, "lap_time_ms"
    )
    return start(
        laps.dropna(subset=["driver", "lap_time_ms"]), state, process_batch, every
    )


def _rank_weekends(times: DataFrame) -> DataFrame:
    def rank_drivers(best_laps: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.dense_rank(best_laps, WEEKEND_KEY, "best_lap_ms", "q_rank")

    min_exprs = (F.min(name).alias(name) for name in ("round_number", "best_lap_ms"))
    return pace.apply_per_weekend(
        times.groupBy(*DRIVER_WEEKEND_KEY).agg(*min_exprs), rank_drivers, times
    )
