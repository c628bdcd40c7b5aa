"""Queries that evaluate external model predictions against the stored qualifying laps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import reports
from gridcast.plans import scoring
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse

# External models pivoted into hit matrix columns by default.
OUTSIDE_MODELS = ("alder", "birch", "cedar", "damson")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's overall MAE, pole pick MAE and hit rates."""
    return reports.publish_scorecard(
        _load_predictions(spark, data_dir), Warehouse.temporary(spark)
    )


def pole_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual pole sitter, the pick, its qualifying rank and a hit flag per weekend and model."""
    return reports.publish_pole_report(
        _load_predictions(spark, data_dir), Warehouse.temporary(spark)
    )


def pole_hit_matrix(
    spark: SparkSession, data_dir: str, models: Sequence[str] = OUTSIDE_MODELS
) -> DataFrame:
    """Pivot hit flags and the picks' actual positions into a weekend-by-model matrix."""
    return scoring.build_hit_matrix(
        scoring.pole_report(_load_predictions(spark, data_dir)), models
    )


def predicted_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted grid per weekend, with the actual ranks."""
    scores, laps = Inputs(spark, data_dir).tables("model_scores", "raw_laps")
    return scoring.predicted_order(
        scoring.get_external_predictions(scores, laps), sized_by=scores
    )


def pick_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each model's pick qualified in the top k, and how often its top k included the pole sitter."""
    return scoring.compute_hit_curve(_load_predictions(spark, data_dir))


def scorecard_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by season, track type, rain and weekend format."""
    laps, track_types = Inputs(spark, data_dir).tables("raw_laps", "track_types")
    return scoring.build_scorecard_by_conditions(
        _load_predictions(spark, data_dir), laps, track_types
    )


def consensus_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one pole pick per weekend by plurality vote across models and flag whether it was correct."""
    return scoring.compute_consensus_picks(_load_predictions(spark, data_dir))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.get_external_predictions(
        *Inputs(spark, data_dir).tables("model_scores", "raw_laps")
    )
