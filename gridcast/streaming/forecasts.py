"""Streams that generate forecasts and evaluate forecasts from external models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.jobs.progress import ProgressTracker
from gridcast.models.ensembles import TREES, forest
from gridcast.models.forecast import fit_forecaster, forecast
from gridcast.models.registry import ModelBundle
from gridcast.operators.joins import semi_join
from gridcast.plans import pace, scoring
from gridcast.plans.pre_qualifying import (
    aggregate_driver_weekends,
    build_features_from_weekends,
)
from gridcast.racing import DEFAULT_HOLDOUT, SERIES_KEY, WEEKEND_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.sources.tables import materialize_distinct_keys
from gridcast.streaming.runner import start
from gridcast.warehouse import Warehouse

FORECASTER = "forecaster"


def keep_pole_forecast(
    inputs: Inputs,
    warehouse: Warehouse,
    every: str | None = None,
    first_season: int = DEFAULT_HOLDOUT,
    trees: int = TREES,
) -> StreamingQuery:
    """Maintain the predicted qualifying order in ``pole_forecast`` for every weekend from ``first_season`` onward.

    The first run aggregates the earlier seasons, trains the model on them and saves it; later runs only load it.
    Each micro-batch re-ranks the affected weekends. This changes driver form for later weekends, so forecasts
    are recomputed for the whole series from one stored row per driver and weekend.
    """
    state = warehouse.private("pole_forecast")
    stints_table = state.table("landed_stints")
    weekends_table = state.table("driver_weekends")
    model_store = warehouse.models(FORECASTER)

    def aggregate_history() -> None:
        laps = inputs.table("raw_laps").filter(F.col("season") < first_season)
        weekends_table.replace(
            aggregate_driver_weekends(pace.aggregate_stints(laps), laps)
        )

    def train_model() -> None:
        features = build_features_from_weekends(
            weekends_table.read(), inputs.table("driver_standings")
        )
        model = fit_forecaster(
            materialize(features, "training"), forest(trees), first_season
        )
        ModelBundle({FORECASTER: model}).save(model_store)

    setup = ProgressTracker(state, "setup")
    setup.run("history", aggregate_history)
    setup.run("model", train_model)
    forecaster = ModelBundle.load(model_store).models[FORECASTER]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekends = materialize_distinct_keys(batch_df, WEEKEND_KEY)
        series = weekends.select(*SERIES_KEY).distinct()
        # Stored laps have no unique ID and identical rows all count, so replays are detected by batch ID.
        stints_table.append_missing(
            pace.aggregate_stints(batch_df).withColumn("batch_id", F.lit(batch_id)),
            [*pace.STINT_KEY, "batch_id"],
        )
        weekends_table.replace_units(
            aggregate_driver_weekends(stints_table.read_units(weekends, WEEKEND_KEY)),
            WEEKEND_KEY,
            weekends,
        )

        standings = semi_join(inputs.table("driver_standings"), series, SERIES_KEY)
        features = build_features_from_weekends(
            weekends_table.read_units(series, SERIES_KEY), standings
        )
        predictions = forecast(
            forecaster, materialize(features, "features"), first_season
        )
        warehouse.table("pole_forecast").replace_units(predictions, SERIES_KEY, series)

    return start(
        inputs.stream("raw_laps").filter(F.col("season") >= first_season),
        state,
        process_batch,
        every,
    )


def keep_season_scorecard(
    inputs: Inputs, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each external model's accuracy per season in ``season_scorecard`` as forecasts and corrections arrive.

    Only the affected weekends are re-evaluated; season metrics are aggregated from one stored row per model and
    weekend. The true ranks are computed when the stream starts.
    """
    state = warehouse.private("season_scorecard")
    ranks_table, scores_table, results_table = (
        state.table(name) for name in ("true_ranks", "latest_scores", "weekend_results")
    )
    ranks_table.replace(scoring.compute_true_ranks(inputs.table("raw_laps")))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        weekends = materialize_distinct_keys(batch_df, WEEKEND_KEY)
        seasons = weekends.select("season").distinct()
        latest_scores = scores_table.merge(
            batch_df, WEEKEND_KEY, weekends, scoring.latest_scores
        )
        predictions = scoring.with_true_rank(
            latest_scores, ranks_table.read_units(weekends, WEEKEND_KEY)
        )
        results_table.replace_units(
            scoring.compute_weekend_results(predictions), WEEKEND_KEY, weekends
        )
        accuracy = scoring.compute_accuracy(
            results_table.read_units(seasons, ["season"]), ["model_name", "season"]
        )
        warehouse.table("season_scorecard").replace_units(accuracy, ["season"], seasons)

    return start(inputs.stream("model_scores"), state, process_batch, every)
