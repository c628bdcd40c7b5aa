"""Test that gradient boosting on columnar blocks produces the same models as MLlib in fewer passes."""

import gc
import uuid
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.models import boosting, ensembles
from gridcast.models.ensembles import TrainingSet, build_booster, forest
from gridcast.scratch import materialize

FEATURES = ("pace", "form", "wet", "gap", "constant")


def make_synthetic_rows(spark, num_rows):
    """Build a synthetic DataFrame with continuous, discrete, nullable, sparse and constant features."""
    df = spark.range(num_rows).selectExpr(
        "id AS series_id",
        "hash(id, 1) / 1e9 AS pace",
        "nullif(pmod(hash(id, 2), 20), 7) AS form",
        "int(pmod(hash(id, 3), 5) = 0) AS wet",
        "greatest(hash(id, 4) / 1e9 - 1, 0) AS gap",
        "3 AS constant",
    )
    target = F.expr(
        "4 * sin(2 * pace) + nvl(form, 9) * (1 + wet) / 3 + 5 * gap + hash(series_id, 5) / 1e9"
    )
    return materialize(df.withColumn("target", target))


def assert_same_model(model, expected, df):
    assert model.regressor.totalNumNodes == expected.regressor.totalNumNodes
    assert model.regressor.treeWeights == expected.regressor.treeWeights
    for get_values in (
        lambda fitted: fitted.regressor.featureImportances.toArray(),
        lambda fitted: fitted.predict(df)
        .select("series_id", "prediction")
        .toArrow()
        .sort_by("series_id")[1],
    ):
        assert np.allclose(get_values(model), get_values(expected), rtol=0, atol=1e-9)


def count_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


def fit_in_blocks(training, estimator, monkeypatch):
    """Fit with block boosting and return the model and the trees sent to each histogram pass."""
    monkeypatch.setattr(ensembles, "BLOCK_BOOSTING_ROWS", 1)
    monkeypatch.setattr(
        boosting,
        "_summed_histograms",
        histogram_spy := Mock(wraps=boosting._summed_histograms),
    )
    return training.fit(estimator), [
        call.args[1][0] for call in histogram_spy.call_args_list
    ]


def test_boosters_on_a_large_table_share_one_pass_per_level(spark):
    training = TrainingSet(make_synthetic_rows(spark, 300_000), FEATURES)
    num_trees = 5
    boosters = {
        name: model
        for name, model in ensembles.build_standard_ensembles(num_trees).items()
        if name != "forest"
    }
    assert (
        count_stages(spark, lambda: training.fit_all(boosters))
        < len(boosters) * num_trees * ensembles.DEPTH
    )


def test_block_boosting_matches_mllib(spark, monkeypatch):
    df = make_synthetic_rows(spark, 30_000)
    training = TrainingSet(df, FEATURES)
    estimators = {
        "plain": build_booster(12, seed=67),
        "forest": forest(2),
        "sampled": build_booster(12, subsamplingRate=0.8),
        "coarse": build_booster(3, minInstancesPerNode=2000, maxDepth=5, maxBins=8),
    }
    expected = training.fit_all(estimators)
    monkeypatch.setattr(ensembles, "BLOCK_BOOSTING_ROWS", 1)
    models = training.fit_all(estimators)
    assert list(models) == list(estimators)
    for name in estimators:
        assert_same_model(models[name], expected[name], df)


@pytest.mark.parametrize("count, target", [(1, "target"), (50, "3d"), (3000, "target")])
def test_executor_side_aggregation_handles_empty_and_constant_target_blocks(
    spark, monkeypatch, count, target
):
    df = make_synthetic_rows(spark, count).withColumn("target", F.expr(target))
    monkeypatch.setattr(ensembles.settings, "training_partitions", lambda *_: 8)
    training = TrainingSet(df, FEATURES)
    expected = training.fit(build_booster(1))
    monkeypatch.setattr(ensembles, "BLOCK_BOOSTING_ROWS", 1)
    monkeypatch.setattr(boosting, "_MAX_DIRECT_SUMS", 2)
    assert_same_model(training.fit(build_booster(1)), expected, df)


@pytest.mark.parametrize(
    "variation",
    [{"lossType": "absolute"}, {"featureSubsetStrategy": "sqrt"}, {"weightCol": "w"}],
)
def test_unsupported_estimators_fall_back_to_mllib(spark, variation):
    assert boosting.supports_block_boosting(
        build_booster()
    ) and not boosting.supports_block_boosting(build_booster(**variation))


def test_pass_applies_at_most_two_prior_trees_and_cache_refresh_preserves_model(
    spark, monkeypatch
):
    df = make_synthetic_rows(spark, 3000)
    training = TrainingSet(df, FEATURES)
    estimator = build_booster(8, subsamplingRate=0.8, maxDepth=2)
    expected = training.fit(estimator)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 6, raising=False)
    model, trees_per_pass = fit_in_blocks(training, estimator, monkeypatch)
    assert max(map(len, trees_per_pass)) == 3
    assert_same_model(model, expected, df)


def test_speculative_root_split_saves_a_pass_and_preserves_model(spark, monkeypatch):
    df = make_synthetic_rows(spark, 3000)
    training = TrainingSet(df, FEATURES)
    estimator = build_booster(5, maxDepth=3)
    expected = training.fit(estimator)
    model, trees_per_pass = fit_in_blocks(training, estimator, monkeypatch)
    assert len(trees_per_pass) <= 12
    assert_same_model(model, expected, df)


def test_workers_freeze_library_objects_to_avoid_repeated_gc(spark, monkeypatch):
    probe_rdd = spark.sparkContext.parallelize(range(16), 16)
    fit_in_blocks(
        TrainingSet(make_synthetic_rows(spark, 3000), FEATURES),
        build_booster(3),
        monkeypatch,
    )
    assert any(
        probe_rdd.map(lambda _: len(gc.get_objects()) < gc.get_freeze_count()).collect()
    )
