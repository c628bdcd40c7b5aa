"""Evaluate forecasts against actual qualifying results.

*Predictions* are rows of ``model_name``, the weekend key, ``driver``, ``prediction`` and ``true_rank``.
They can come from internal models, which also provide ``team_name``, or from external models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.statistics import percentage
from gridcast.functions.text import position_label
from gridcast.functions.values import flag, nan_to_null
from gridcast.operators.groups import top_n_per_group, with_row_number
from gridcast.operators.joins import null_safe_join
from gridcast.operators.reshape import pivot_aggregates
from gridcast.plans import pace, weekends
from gridcast.racing import DRIVER_WEEKEND_KEY, WEEKEND_KEY

FORECAST_KEY = ("model_name", *WEEKEND_KEY)
SCORE_KEY = (*FORECAST_KEY, "driver")


def compute_true_ranks(laps: DataFrame) -> DataFrame:
    """Rank drivers who set a qualifying time by best lap. Ties share a rank, so a weekend can have two poles."""
    ranked = pace.rank_timed_entries(pace.filter_qualifying_laps(laps))
    return ranked.select(*DRIVER_WEEKEND_KEY, F.col("session_rank").alias("true_rank"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score per model, driver and weekend, even if its prediction is null (withdrawn)."""
    return scores.groupBy(*SCORE_KEY).agg(
        F.max("score_id").alias("score_id"),
        F.max_by(nan_to_null("prediction"), "score_id").alias("prediction"),
    )


def with_true_rank(latest: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join the latest scores to the true ranks, dropping null predictions and drivers without a qualifying time."""
    return (
        latest.filter(F.isnotnull("prediction"))
        .drop("score_id")
        .join(ranks, list(DRIVER_WEEKEND_KEY))
    )


def get_external_predictions(scores: DataFrame, laps: DataFrame) -> DataFrame:
    """Convert external model scores to the predictions schema."""
    return with_true_rank(latest_scores(scores), compute_true_ranks(laps))


def compute_weekend_results(predictions: DataFrame) -> DataFrame:
    """Compute the total error, the pole pick and the pick's true rank per model and weekend.

    The pick uses a min aggregate, so a weekend of any size is partially aggregated before the shuffle.
    ``pole_driver`` is the alphabetically first rank-1 driver among those that the model scored.
    """
    true_rank = F.col("true_rank")
    totals = predictions.groupBy(*FORECAST_KEY).agg(
        F.count("*").alias("scores"),
        F.sum(F.abs(F.col("prediction") - true_rank)).alias("total_error"),
        F.min(F.when(true_rank == 1, F.col("driver"))).alias("pole_driver"),
        F.min(F.struct(*prediction_sort_columns(predictions), "true_rank")).alias(
            "pick"
        ),
    )
    pick_rank = F.col("pick.true_rank").cast("int")
    pick_cols = {
        "pick_driver": F.col("pick.driver"),
        "pick_rank": pick_rank,
        "hit": flag(pick_rank == 1),
    }
    if "team_name" in predictions.columns:
        pick_cols["pick_team"] = F.col("pick.team_name")
    return totals.withColumns(pick_cols).drop("pick")


def prediction_sort_columns(predictions: DataFrame) -> list[str]:
    """Return the sort columns for a predicted grid: lowest prediction first, with ties broken by name."""
    return [
        name
        for name in ("prediction", "driver", "team_name")
        if name in predictions.columns
    ]


def compute_accuracy(
    results: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Aggregate weekend results into overall MAE, top-pick MAE, and pole and top-three hit rates."""
    pick_count, hit_count = F.count("*"), F.sum("hit")
    return results.groupBy(*keys).agg(
        F.sum("scores").alias("scores"),
        pick_count.alias("weekends"),
        (F.sum("total_error") / F.sum("scores")).alias("mae"),
        F.avg(F.col("pick_rank") - 1).alias("top_pick_mae"),
        hit_count.alias("hits"),
        percentage(hit_count, pick_count).alias("hit_pct"),
        percentage(F.count_if(F.col("pick_rank") <= 3), pick_count).alias("top3_pct"),
    )


def build_scorecard(predictions: DataFrame) -> DataFrame:
    """Build one row per model with its :func:`compute_accuracy` metrics, ranked by hit rate."""
    metrics = compute_accuracy(compute_weekend_results(predictions))
    # The unpartitioned window is safe because there is only one row per model.
    rank = F.row_number().over(Window.orderBy(F.desc("hit_pct"), "model_name"))
    return metrics.select("model_name", rank.alias("place"), *metrics.columns[1:])


def build_scorecard_by_conditions(
    predictions: DataFrame, laps: DataFrame, track_types: DataFrame
) -> DataFrame:
    """Break down each model's accuracy by season, track type, weather and weekend format."""
    conditions = weekends.with_track_label(
        weekends.compute_weekend_flags(laps), track_types
    )
    results = null_safe_join(
        compute_weekend_results(predictions), conditions, WEEKEND_KEY
    )
    dimensions = [
        F.col("season").cast("string").alias("season"),
        F.col("track_type").alias("track"),
        F.when(F.col("weekend_rain_flag") == 1, "wet")
        .otherwise("dry")
        .alias("weather"),
        F.when(F.col("is_sprint") == 1, "sprint").otherwise("normal").alias("format"),
    ]
    measures = ["model_name", "scores", "total_error", "pick_rank", "hit"]
    buckets = results.select(*measures, *dimensions).unpivot(
        measures, None, "dimension", "bucket"
    )
    keys = ("model_name", "dimension", "bucket")
    return compute_accuracy(buckets, keys).select(
        *keys, "scores", "weekends", "hits", "mae", "hit_pct"
    )


def pole_report(predictions: DataFrame) -> DataFrame:
    """Compare each model's pick with the actual pole sitter, for weekends where any model scored the pole sitter."""
    results = compute_weekend_results(predictions)
    return (
        results.withColumn(
            "pole_driver", F.min("pole_driver").over(Window.partitionBy(*WEEKEND_KEY))
        )
        .filter(F.isnotnull("pole_driver"))
        .select(
            *WEEKEND_KEY,
            "model_name",
            F.upper("event_name").alias("event_title"),
            "pole_driver",
            *(name for name in ("pick_driver", "pick_team") if name in results.columns),
            "pick_rank",
            position_label("pick_rank").alias("pick_label"),
            "hit",
        )
    )


def build_hit_matrix(report: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot :func:`pole_report` output to one row per weekend, with hit and label columns per listed model."""
    labelled = report.withColumnRenamed("pick_label", "label")
    pivot_aggs = pivot_aggregates(("hit", "label"), "model_name", models)
    return (
        labelled.groupBy(*WEEKEND_KEY).agg(*pivot_aggs)
        if models
        else report.select(*WEEKEND_KEY).distinct()
    )


def with_predicted_rank(
    rows: DataFrame, partition_cols: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Add ``predicted_rank``, the 1-based row number per partition, ordered by :func:`prediction_sort_columns`."""
    ranked = with_row_number(
        rows,
        partition_cols,
        prediction_sort_columns(rows),
        "predicted_rank",
        sized_by=sized_by,
    )
    return ranked.withColumn("predicted_rank", F.col("predicted_rank").cast("int"))


def predicted_order(
    predictions: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Build each model's predicted grid per weekend, with true ranks and rank errors."""
    rank_error = F.col("predicted_rank") - F.col("true_rank")
    return with_predicted_rank(
        predictions, [*WEEKEND_KEY, "model_name"], sized_by
    ).select(
        *SCORE_KEY,
        "prediction",
        "predicted_rank",
        "true_rank",
        rank_error.alias("rank_error"),
    )


def compute_hit_curve(predictions: DataFrame, max_k: int = 10) -> DataFrame:
    """For k up to ``max_k``, compute how often the pick made the top k and the predicted top k included the pole."""
    predicted_rank = F.col("place")
    true_rank = F.col("true_rank")
    k = F.col("k")
    outcomes = (
        top_n_per_group(
            predictions,
            FORECAST_KEY,
            prediction_sort_columns(predictions),
            max_k,
            "place",
        )
        .groupBy(*FORECAST_KEY)
        .agg(
            F.min_by(true_rank, predicted_rank).alias("pick_rank"),
            F.min(F.when(true_rank == 1, predicted_rank)).alias("pole_place"),
        )
    )
    return (
        outcomes.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
        .groupBy("model_name", "k")
        .agg(
            F.count("*").alias("weekends"),
            F.count_if(F.col("pick_rank") <= k).alias("pick_hits"),
            F.count_if(F.col("pole_place") <= k).alias("pole_hits"),
        )
        .withColumns(
            {
                "pick_pct": _percent_of_weekends("pick_hits"),
                "pole_pct": _percent_of_weekends("pole_hits"),
            }
        )
    )


def compute_consensus_picks(predictions: DataFrame) -> DataFrame:
    """Select the driver picked by the most models for each weekend, breaking ties alphabetically."""
    votes = (
        compute_weekend_results(predictions)
        .groupBy(*WEEKEND_KEY, "pick_driver", "pick_rank")
        .agg(F.count("*").alias("votes"))
    )
    sort_key = F.struct(-F.col("votes"), "pick_driver")
    return (
        votes.groupBy(*WEEKEND_KEY)
        .agg(
            F.sum("votes").alias("models"),
            F.count("*").alias("distinct_picks"),
            F.min_by(F.struct("pick_driver", "votes", "pick_rank"), sort_key).alias(
                "winner"
            ),
        )
        .select(
            *WEEKEND_KEY,
            "models",
            "distinct_picks",
            "winner.*",
            flag(F.col("winner.pick_rank") == 1).alias("hit"),
        )
    )


def _percent_of_weekends(count_col: str) -> Column:
    return percentage(F.col(count_col), F.col("weekends"))
