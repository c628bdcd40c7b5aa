"""Training, scoring and picking as separate steps that hand over through the warehouse."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.jobs import reports
from gridcast.models import chances
from gridcast.models.ensembles import (
    TREES,
    TrainingSet,
    predict_all,
    build_standard_ensembles,
)
from gridcast.models.registry import ModelBundle
from gridcast.plans import matrix, scoring
from gridcast.plans.features import FeatureSources, feature_table
from gridcast.plans.pre_qualifying import build_labelled_features
from gridcast.racing import DEFAULT_HOLDOUT, SEASON_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse

QUALIFYING_MODELS = "qualifying"


def train_models(
    features: DataFrame,
    warehouse: Warehouse,
    estimators: Mapping[str, Estimator],
    holdout: int = DEFAULT_HOLDOUT,
) -> ModelBundle:
    """Fit the models on the seasons before ``holdout``, and save them with their name codes and feature list."""
    codes = matrix.build_label_codes(features)
    train, _ = matrix.split(matrix.build_training_matrix(features, codes, holdout))
    bundle = ModelBundle(TrainingSet(train, matrix.FEATURES).fit_all(estimators), codes)
    bundle.save(warehouse.models(QUALIFYING_MODELS))
    return bundle


def predict(
    bundle: ModelBundle, features: DataFrame, first_season: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """Every model's predictions for the feature rows from ``first_season`` on, with or without a known result."""
    return predict_all(
        bundle.models,
        matrix.encode(features.filter(F.col("season") >= first_season), bundle.codes),
    )


def score_features(
    features: DataFrame, warehouse: Warehouse, first_season: int = DEFAULT_HOLDOUT
) -> None:
    """Replace ``predictions`` with those of the newest saved models. Nothing is fitted."""
    bundle = ModelBundle.load(warehouse.models(QUALIFYING_MODELS))
    warehouse.table("predictions").replace(predict(bundle, features, first_season))


def read_labelled_predictions(
    warehouse: Warehouse, season: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """The stored predictions of one season whose true rank is known."""
    return (
        warehouse.table("predictions")
        .read()
        .filter((F.col("season") == season) & F.isnotnull("true_rank"))
    )


def pick_poles(warehouse: Warehouse, season: int = DEFAULT_HOLDOUT) -> None:
    """Replace ``pole_picks`` with each model's pick for every weekend of the season whose result is known."""
    picks = scoring.compute_weekend_results(
        read_labelled_predictions(warehouse, season)
    )
    warehouse.table("pole_picks").replace(
        picks.withColumnRenamed("scores", "candidates")
    )


def train_and_report(
    inputs: Inputs,
    warehouse: Warehouse,
    holdout: int = DEFAULT_HOLDOUT,
    trees: int = TREES,
) -> DataFrame:
    """From the stored tables to the four models' scorecard, pole report and hit matrix, fitting each model once.

    The models score rows that name their event by its code alone, and the saved codes give the names back. The rows
    of the report go to the table ``pole_report``. Returns the scorecard.
    """
    stored = warehouse.table("features")
    stored.replace(feature_table(FeatureSources.read(inputs)))
    models = train_models(
        stored.read(), warehouse, build_standard_ensembles(trees), holdout
    ).models
    codes = ModelBundle.load_codes(warehouse.models(QUALIFYING_MODELS))
    _, test = matrix.split(matrix.build_training_matrix(stored.read(), codes, holdout))
    coded = predict_all(
        models, test, [*SEASON_KEY, "event_code", "driver", "team_name"]
    )
    scorecard, report = reports.publish_all(
        matrix.decode(coded, codes, "event_name"), warehouse
    )
    warehouse.table("pole_report").replace(
        matrix.with_label_code(report, codes, "event_name")
    )
    return scorecard


def estimate_pole_probabilities(
    inputs: Inputs,
    warehouse: Warehouse,
    holdout: int = DEFAULT_HOLDOUT,
    trees: int = TREES,
) -> DataFrame:
    """Replace ``pole_chances`` from the holdout season on, and write and return their loss beside equal chances'."""
    labelled = materialize(
        build_labelled_features(*inputs.tables("raw_laps", "driver_standings")),
        "features",
    )
    table = warehouse.table("pole_chances")
    table.replace(
        chances.predict_pole_probabilities(
            labelled, chances.pole_forest(trees), holdout
        )
    )
    loss = chances.mean_log_loss(table.read())
    with warehouse.reports("pole_loss").new() as folder:
        loss.write.csv(folder, header=True)
    return loss
