"""Test that random forests trained on columnar blocks, in one pass per tree level, match MLlib's."""

from unittest.mock import Mock

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from gridcast.models import bagging, ensembles
from gridcast.models.ensembles import TrainingSet, build_booster, forest
from gridcast.models.nodes import predict_at_depths
from tests.test_boosting import FEATURES, assert_same_model, make_synthetic_rows


def test_large_table_uses_block_bagging_and_matches_mllib(spark, monkeypatch):
    df = make_synthetic_rows(spark, 100_000)
    training = TrainingSet(df, FEATURES)
    expected = ensembles.RankModel(
        forest(5).fit(training._vectors), FEATURES, training.partitions
    )
    monkeypatch.setattr(RandomForestRegressor, "fit", Mock(side_effect=AssertionError))
    model = training.fit(forest(5))
    assert_same_model(model, expected, df)
    depth_predictions, expected_depth_predictions = (
        predict_at_depths(fitted, df.filter("series_id = 3"), (1, 2, 3))
        .first()
        .predictions
        for fitted in (model, expected)
    )
    assert depth_predictions == pytest.approx(expected_depth_predictions, abs=1e-9)


@pytest.mark.parametrize(
    "count, variation",
    [
        (3, {"maxDepth": 1}),
        (3000, {"subsamplingRate": 0.5, "minInstancesPerNode": 40, "seed": 9}),
    ],
)
def test_handles_empty_blocks_and_bootstrap_samples_spanning_batches(
    spark, monkeypatch, configure, count, variation
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = make_synthetic_rows(spark, count).withColumn("target", F.round("target"))
    training = TrainingSet(df, ["pace"])
    estimator = forest(3).setParams(**variation)
    expected = training.fit(estimator)
    monkeypatch.setattr(ensembles, "BLOCK_FOREST_ROWS", 1)
    assert_same_model(training.fit(estimator), expected, df)


@pytest.mark.parametrize(
    "variation",
    [{"bootstrap": False}, {"featureSubsetStrategy": "sqrt"}, {"maxDepth": 8}],
)
def test_unsupported_estimators_fall_back_to_mllib(spark, variation):
    assert bagging.supports_block_bagging(
        forest()
    ) and not bagging.supports_block_bagging(build_booster())
    assert not bagging.supports_block_bagging(forest().setParams(**variation))
