"""Chronological backtests: models are always fitted on seasons before the one they are evaluated on."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.models.ensembles import (
    RankModel,
    TrainingSet,
    forest,
    predict_all,
    with_feature_vector,
)
from gridcast.models.nodes import predict_at_depths
from gridcast.operators.reshape import from_records, union_all
from gridcast.plans import scoring
from gridcast.plans.matrix import FEATURES, LATE_FEATURES, TARGET, split
from gridcast.racing import DEFAULT_HOLDOUT, FEATURE_KEY, WEEKEND_KEY

# Maps each heuristic baseline to the feature it uses as the predicted qualifying rank.
BASELINE_RULES = {
    "recent_form": "recent_q_form",
    "first_practice": "session_rank_fp1",
    "last_year": "q_rank_last_year",
}
# Fallback rank for drivers whose baseline feature is null.
UNKNOWN_RANK = 99.0


def compare_models(
    matrix: DataFrame,
    estimators: Mapping[str, Estimator],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per model with its test accuracy, ordered by descending hit rate."""
    train_df, test_df = split(matrix)
    training_set = TrainingSet(train_df, features)
    accuracy = _accuracy(predict_all(training_set.fit_all(estimators), test_df))
    train_rows = F.lit(training_set.size).cast("bigint").alias("train_rows")
    return accuracy.select("model_name", train_rows, *accuracy.columns[1:]).orderBy(
        F.desc("hit_pct"), "model_name"
    )


def check_leakage(matrix: DataFrame, estimator: Estimator) -> DataFrame:
    """Compare a model's accuracy with and without the features that may be measured after qualifying starts."""
    early_features = [name for name in FEATURES if name not in LATE_FEATURES]
    feature_sets = {"all_features": FEATURES, "early_features": early_features}
    trials = (
        partial(compare_models, matrix, {name: estimator.copy()}, cols)
        for name, cols in feature_sets.items()
    )
    return union_all(run_concurrently(matrix.sparkSession, *trials))


def predicted_grids(matrix: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit a model and return each test row's prediction and predicted rank within its weekend."""
    train_df, test_df = split(matrix)
    predictions = TrainingSet(train_df, FEATURES).fit(estimator).predict(test_df)
    return scoring.with_predicted_rank(
        predictions.select(*FEATURE_KEY, "target", "prediction"), WEEKEND_KEY, test_df
    )


def baseline_scorecard(
    features: DataFrame, holdout: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return each heuristic baseline's accuracy on the holdout season, as a benchmark for trained models."""
    predictions = features.filter(
        (F.col("season") == holdout) & F.isnotnull(TARGET)
    ).select(
        *FEATURE_KEY,
        F.col(TARGET).alias("true_rank"),
        *(
            F.coalesce(feature, F.lit(UNKNOWN_RANK)).alias(rule)
            for rule, feature in BASELINE_RULES.items()
        ),
    )
    return _accuracy(
        predictions.unpivot(
            [*FEATURE_KEY, "true_rank"],
            list(BASELINE_RULES),
            "model_name",
            "prediction",
        )
    )


def walk_forward(matrix: DataFrame, estimator: Estimator) -> DataFrame:
    """Return one row per season after the first, with the accuracy of a model fitted on all earlier seasons."""

    def evaluate_season(season: int) -> tuple:
        training_set = TrainingSet(matrix.filter(F.col("season") < season), FEATURES)
        test_df = matrix.filter(F.col("season") == season)
        result = _accuracy(
            predict_all({"model": training_set.fit(estimator.copy())}, test_df)
        ).first()
        baseline_mae = _constant_baseline_mae(test_df, training_set.mean_target)
        return (
            season,
            training_set.size,
            result.test_rows,
            result.weekends,
            baseline_mae,
            result.mae,
            result.hit_pct,
        )

    spark = matrix.sparkSession
    seasons = sorted(row.season for row in matrix.select("season").distinct().collect())
    return from_records(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_season, season) for season in seasons[1:])
        ),
        "season int, train_rows bigint, test_rows bigint, weekends bigint,"
        " baseline_mae double, mae double, hit_pct double",
    )


def tune_forest(
    matrix: DataFrame,
    validation_season: int = DEFAULT_HOLDOUT - 1,
    depths: Sequence[int] = (2, 4, 6),
    sizes: Sequence[int] = (50, 150),
) -> DataFrame:
    """Grid-search forest depth and size by validation MAE. Only the best is refitted and scored on the test set.

    A split does not depend on its descendants, so a shallower forest with the same size and seed is identical to
    the deepest forest truncated to that depth. Only the deepest forest of each size is fitted during the search.
    """
    spark = matrix.sparkSession
    schema = (
        "max_depth int, trees int, fit_rows bigint, validation_rows bigint,"
        " validation_mae double, chosen boolean, test_mae double"
    )
    train_df, test_df = split(matrix)
    training_set = TrainingSet(
        train_df.filter(F.col("season") < validation_season), FEATURES
    )
    validation_df = train_df.filter(F.col("season") == validation_season)
    validation_rows = validation_df.count()
    if not training_set.size or not validation_rows:
        return from_records(spark, [], schema)

    def compute_mae_by_depth(num_trees: int) -> dict[int, float]:
        predictions = predict_at_depths(
            training_set.fit(forest(num_trees, max(depths))), validation_df, depths
        )
        abs_errors = (
            F.abs(F.col("predictions")[index] - F.col("target"))
            for index in range(len(depths))
        )
        return dict(zip(depths, predictions.agg(*map(F.avg, abs_errors)).first()))

    errors = dict(
        zip(
            sizes,
            run_concurrently(
                spark,
                *(partial(compute_mae_by_depth, num_trees) for num_trees in sizes),
            ),
        )
    )
    trials = [
        (errors[num_trees][depth], depth, num_trees)
        for depth, num_trees in product(depths, sizes)
    ]
    _, best_depth, best_num_trees = min(trials)
    test_mae = _model_mae(
        TrainingSet(train_df, FEATURES).fit(forest(best_num_trees, best_depth)), test_df
    )
    records = []
    for mae, depth, num_trees in trials:
        is_best = (depth, num_trees) == (best_depth, best_num_trees)
        records.append(
            (
                depth,
                num_trees,
                training_set.size,
                validation_rows,
                mae,
                is_best,
                test_mae if is_best else None,
            )
        )
    return from_records(spark, records, schema)


def boosting_error_curve(matrix: DataFrame, estimator: Estimator) -> DataFrame:
    """Return the training and test error after each boosting iteration, using one pass over each split."""
    train_df, test_df = split(matrix)
    training_set = TrainingSet(train_df, FEATURES)
    baseline_mae = _constant_baseline_mae(test_df, training_set.mean_target)
    records = []
    if baseline_mae is not None:
        regressor = training_set.fit(estimator).regressor
        train_mse = regressor.evaluateEachIteration(
            with_feature_vector(train_df, FEATURES), "squared"
        )
        test_mae = regressor.evaluateEachIteration(
            with_feature_vector(test_df, FEATURES), "absolute"
        )
        records = [
            (n, mse**0.5, mae, baseline_mae)
            for n, (mse, mae) in enumerate(zip(train_mse, test_mae), start=1)
        ]
    schema = "tree_count int, train_rmse double, test_mae double, baseline_mae double"
    return from_records(matrix.sparkSession, records, schema)


def _accuracy(predictions: DataFrame) -> DataFrame:
    return scoring.compute_accuracy(
        scoring.compute_weekend_results(predictions)
    ).withColumnRenamed("scores", "test_rows")


def _model_mae(model: RankModel, df: DataFrame) -> float | None:
    return (
        model.predict(df)
        .agg(F.avg(F.abs(F.col("prediction") - F.col("target"))))
        .first()[0]
    )


def _constant_baseline_mae(df: DataFrame, prediction: float | None) -> float | None:
    return df.agg(F.avg(F.abs(F.col("target") - F.lit(prediction)))).first()[0]
