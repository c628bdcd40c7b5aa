"""Forecast the qualifying order from pre-qualifying features."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.models.ensembles import RankModel, TrainingSet
from gridcast.plans import scoring
from gridcast.plans.pre_qualifying import EARLY_FEATURES
from gridcast.racing import DEFAULT_HOLDOUT, DRIVER_WEEKEND_KEY, WEEKEND_KEY


def fit_forecaster(
    labelled_df: DataFrame, estimator: Estimator, first_season: int = DEFAULT_HOLDOUT
) -> RankModel:
    """Fit a model on pre-qualifying features from the seasons before ``first_season``.

    Debuts are excluded from training, because open events with huge one-off fields would skew the rank distribution.
    """
    train_df = labelled_df.filter(
        (F.col("season") < first_season)
        & F.isnotnull("target")
        & F.isnotnull("recent_q_form")
    )
    return TrainingSet(train_df, EARLY_FEATURES).fit(estimator)


def forecast(
    model: RankModel, labelled_df: DataFrame, first_season: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """Predict each weekend's qualifying order from ``first_season`` on, including debutants. Rank 1 is pole."""
    holdout_df = labelled_df.filter(F.col("season") >= first_season)
    predictions_df = model.predict(holdout_df).select(
        *DRIVER_WEEKEND_KEY, "upcoming", "target", "prediction"
    )
    return scoring.with_predicted_rank(predictions_df, WEEKEND_KEY, holdout_df)
