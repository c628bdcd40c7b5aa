"""Tests for how tree training is partitioned and batched, and that this does not change the fitted models."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.models import backtests, ensembles
from gridcast.models.chances import pole_forest
from gridcast.models.ensembles import TrainingSet, forest
from gridcast.plans.matrix import FEATURES
from gridcast.scratch import materialize

NUM_ROWS = 1200


@pytest.fixture(scope="module")
def matrix(spark):
    """Synthetic feature matrix with some null values and a target derived from two of the features."""
    features_df = spark.range(NUM_ROWS).selectExpr(
        "id % 3 AS series_id",
        "int(2022 + id % 4) AS season",
        "'North' AS event_name",
        "string(id) AS driver",
        "'Team' AS team_name",
        "if(id % 4 = 3, 'test', 'train') AS split_name",
        *(
            f"nullif(pmod(hash(id, '{name}'), 50), 7) / 4 AS {name}"
            for name in FEATURES
        ),
    )
    target = F.expr(
        "round(nvl(recent_q_form, 3) + nvl(session_rank_fp1, 9) + int(driver) % 5)"
    )
    return materialize(features_df.withColumn("target", target))


def get_tree_debug_lines(model):
    return model.regressor.toDebugString.splitlines()[1:]


def test_tuning_reuses_shared_tree_levels_and_matches_separate_fits(
    matrix, monkeypatch
):
    fit_calls, original_fit = [], TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet,
        "fit",
        lambda self, estimator: fit_calls.append(estimator)
        or original_fit(self, estimator),
    )
    tuning_results = backtests.tune_forest(matrix, sizes=(3, 8)).collect()
    assert len(tuning_results) == 6 and len(fit_calls) == 3

    training_set = TrainingSet(matrix.where("season < 2024"), FEATURES)
    for row in tuning_results:
        predictions_df = training_set.fit(forest(row.trees, row.max_depth)).predict(
            matrix.where("season = 2024")
        )
        expected_mae = predictions_df.selectExpr(
            "avg(abs(prediction - target))"
        ).first()[0]
        assert row.validation_mae == pytest.approx(expected_mae, rel=1e-12)


@pytest.mark.parametrize(
    "estimator, in_small_passes", [(forest, True), (pole_forest, False)]
)
def test_number_of_training_passes_does_not_change_trees(
    matrix, monkeypatch, estimator, in_small_passes
):
    training_set = TrainingSet(matrix, FEATURES)
    default_model = training_set.fit(estimator(12))
    monkeypatch.setattr(ensembles, "MANY_ROWS", NUM_ROWS)
    large_input_model = training_set.fit(estimator(12))
    assert get_tree_debug_lines(large_input_model) == get_tree_debug_lines(
        default_model
    )
    assert (
        large_input_model.regressor.getMaxMemoryInMB()
        < default_model.regressor.getMaxMemoryInMB()
    ) == in_small_passes


def test_training_partition_size_is_bounded_for_large_input(spark):
    df = spark.range(1_000_000).selectExpr(
        "id AS series_id", "id % 9 AS pace", "1d AS target"
    )
    estimator = Mock()
    model = TrainingSet(df, ["pace"]).fit(estimator)
    partition_sizes = (
        estimator.fit.call_args.args[0]
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 1_000_000
        and partition_sizes.max() < 135_000
        and len(partition_sizes) == model.training_partitions
    )


def test_multi_partition_forest_is_independent_of_input_partitioning(matrix, configure):
    configure(settings.TRAINING_PARTITION_ROWS, NUM_ROWS // 10)
    model_a, model_b = (
        TrainingSet(matrix.repartition(num_partitions), FEATURES).fit(forest(3))
        for num_partitions in (1, 7)
    )
    assert model_a.training_partitions == 10 and get_tree_debug_lines(
        model_a
    ) == get_tree_debug_lines(model_b)
