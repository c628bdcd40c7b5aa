"""Resumable end-to-end pipelines from the raw feeds to features and pole picks."""

from collections.abc import Sequence
from functools import partial

from gridcast.concurrency import run_concurrently
from gridcast.jobs import features, laps, modelling, standings
from gridcast.jobs.progress import ProgressTracker
from gridcast.models.ensembles import TREES, build_standard_ensembles
from gridcast.plans.standings_feed import CHAMPIONSHIPS
from gridcast.racing import DEFAULT_HOLDOUT, DEFAULT_SEASONS, QUICK_LAP_PERCENT
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse


def feeds_to_features(
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> None:
    """Load laps and both standings tables concurrently, then build the features from the loaded tables.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage.
    """
    progress = ProgressTracker(warehouse, run_id)
    loaders = {
        "raw_laps": partial(laps.load_laps, inputs, warehouse, seasons, percent),
        **{
            championship.table: partial(
                standings.load_standings, inputs, warehouse, championship, seasons
            )
            for championship in CHAMPIONSHIPS
        },
    }
    run_concurrently(
        warehouse.spark,
        *(partial(progress.run, stage, loader) for stage, loader in loaders.items())
    )
    progress.run("features", partial(features.build_features, inputs, warehouse))


def feeds_to_pole_picks(
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    holdout: int = DEFAULT_HOLDOUT,
    trees: int = TREES,
    percent: int = QUICK_LAP_PERCENT,
) -> None:
    """Load the feeds, build the features, fit the four models, predict the holdout season and pick its poles.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage.
    """
    feeds_to_features(inputs, warehouse, run_id, seasons, percent)
    progress = ProgressTracker(warehouse, run_id)
    features_df = warehouse.table("features").read()
    progress.run(
        "models",
        partial(
            modelling.train_models,
            features_df,
            warehouse,
            build_standard_ensembles(trees),
            holdout,
        ),
    )
    progress.run(
        "predictions",
        partial(modelling.score_features, features_df, warehouse, holdout),
    )
    progress.run("pole_picks", partial(modelling.pick_poles, warehouse, holdout))
