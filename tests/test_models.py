"""Model tests covering holdout accuracy, agreement with exact solutions where available, and data leakage."""

import json
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.jobs import modelling
from gridcast.models import (
    backtests,
    chances,
    explanation,
    importance,
    per_series,
    ridge,
)
from gridcast.models.ensembles import (
    TrainingSet,
    build_booster,
    forest,
    build_standard_ensembles,
)
from gridcast.models.forests import Forest, bootstrap_weights
from gridcast.models.registry import ModelBundle
from gridcast.plans.matrix import (
    CODE_COLUMNS,
    FEATURES,
    decode,
    encode,
    build_label_codes,
    split,
)
from gridcast.plans.pre_qualifying import build_labelled_features
from gridcast.queries import live, models
from gridcast.queries.features import feature_table, training_matrix
from gridcast.racing import DRIVER_WEEKEND_KEY, FEATURE_KEY, WEEKEND_KEY
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.warehouse import Warehouse
from tests.brute_force import predict_with_exhaustive_tree
from tests.compare import to_tuples

# Boosting runs several Spark jobs per tree, so accuracy tests share one fit and the other tests use few trees.
NUM_TREES = 10
KEY_COLUMNS = list(FEATURE_KEY)


@pytest.fixture(scope="module")
def matrix(spark, data_dir):
    return materialize(training_matrix(spark, data_dir))


@pytest.fixture(scope="module")
def sides(matrix):
    """Return the train and test splits as pandas DataFrames sorted by key."""
    return [
        split_df.toPandas().sort_values(KEY_COLUMNS, ignore_index=True)
        for split_df in split(matrix)
    ]


@pytest.fixture(scope="module")
def baseline_mae(sides):
    train, test = sides
    return (test.target - train.target.mean()).abs().mean()


@pytest.fixture(scope="module")
def fitted_forest(matrix):
    return TrainingSet(split(matrix)[0], FEATURES).fit(forest())


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    """Return a warehouse containing the four full-size models and their reports."""
    warehouse = Warehouse.temporary(spark)
    modelling.train_and_report(Inputs(spark, data_dir), warehouse)
    return warehouse


@pytest.fixture(scope="module")
def full_models(trained):
    return ModelBundle.load(trained.models(modelling.QUALIFYING_MODELS)).models


@pytest.fixture(scope="module")
def forecast_rows(spark, data_dir):
    """Return the pre-qualifying rows with non-null target and recent qualifying form."""
    labelled_df = build_labelled_features(
        *Inputs(spark, data_dir).tables("raw_laps", "driver_standings")
    )
    return (
        labelled_df.select(*DRIVER_WEEKEND_KEY, "target", "recent_q_form")
        .dropna()
        .toPandas()
    )


def make_mock_estimator(model):
    return Mock(**{"fit.return_value": model.regressor})


def test_features_exclude_keys_target_and_qualifying_columns():
    assert len(FEATURES) == 36
    assert not [
        name
        for name in FEATURES
        if name.endswith("_q") or name in (*FEATURE_KEY, "target")
    ]
    assert "session_rank_sq" in FEATURES


def test_label_encoding_round_trips(spark, data_dir):
    features_df = materialize(feature_table(spark, data_dir))
    codes_df = build_label_codes(features_df)
    df = encode(features_df, codes_df).select(
        "series_id", "season", *CODE_COLUMNS.values()
    )
    for name in CODE_COLUMNS:
        df = decode(df, codes_df, name)
    assert sorted(to_tuples(df.select(KEY_COLUMNS))) == sorted(
        to_tuples(features_df.select(KEY_COLUMNS))
    )


def test_full_model_reports_match_backtest(
    matrix, sides, baseline_mae, trained, full_models
):
    backtest = backtests.compare_models(
        matrix,
        {name: make_mock_estimator(model) for name, model in full_models.items()},
    )
    backtest = backtest.toPandas().set_index("model_name")
    report = trained.table("pole_report").read().toPandas()
    assert len(backtest) == 4 and (backtest.mae <= 0.7 * baseline_mae).all()
    assert report.groupby("model_name").hit.sum().to_dict() == backtest.hits.to_dict()

    test = sides[1]
    weekend_key = [*WEEKEND_KEY, "event_code"]
    poles = test[test.target == 1].groupby(weekend_key).driver.min()
    assert (
        len(report) == 4 * len(poles)
        and report.set_index(weekend_key).pole_driver.to_dict() == poles.to_dict()
    )
    picks = report.rename(
        columns={"pick_driver": "driver", "pick_team": "team_name"}
    ).merge(test, on=KEY_COLUMNS)
    assert list(picks.pick_label) == [f"P{rank:.0f}" for rank in picks.target] and len(
        picks
    ) == len(report)
    random_pick_rank = test.groupby(weekend_key).target.mean()[poles.index].mean()
    assert (
        report.groupby("model_name").pick_rank.mean() <= 0.6 * random_pick_rank
    ).all()

    hits = trained.spark.read.csv(
        trained.reports("hits").latest(), header=True, escape='"'
    ).toPandas()
    assert {
        name: hits[f"hit_{name}"].astype(int).sum() for name in full_models
    } == backtest.hits.to_dict()


def test_boosting_keeps_improving_after_fifty_trees(matrix, baseline_mae, full_models):
    booster = make_mock_estimator(full_models["boost_a"])
    curve = (
        backtests.boosting_error_curve(matrix, booster)
        .toPandas()
        .set_index("tree_count")
    )
    assert (
        curve.train_rmse[150] < 0.99 * curve.train_rmse[50] < 0.95 * curve.train_rmse[1]
    )
    assert curve.test_mae[150] < min(curve.test_mae[1], 0.7 * baseline_mae)
    grids = (
        backtests.predicted_grids(matrix, booster)
        .toPandas()
        .sort_values(["prediction", "driver", "team_name"])
    )
    assert (grids.prediction - grids.target).abs().mean() == pytest.approx(
        curve.test_mae[150]
    )
    assert (
        grids.predicted_rank == grids.groupby(list(WEEKEND_KEY)).cumcount() + 1
    ).all()


def test_top_features_of_each_full_model_include_form_or_session_rank(
    spark, full_models
):
    top_three = (
        importance.top_features(importance.gain_importances(spark, full_models))
        .where("place <= 3")
        .collect()
    )
    matching_models = {
        row.model_name
        for row in top_three
        if row.feature.startswith(("recent_q_form", "session_rank"))
    }
    assert matching_models == set(full_models)


def test_forest_is_deterministic_across_core_counts(
    matrix, fitted_forest, full_models, tmp_path
):
    script = """
import sys
from gridcast import session
from gridcast.models import backtests, ensembles
spark = session.builder().master("local[1]").config("spark.sql.shuffle.partitions", "3").getOrCreate()
grids = backtests.predicted_grids(spark.read.parquet(sys.argv[1]), ensembles.forest())
print(sorted(row.prediction for row in grids.collect()))
"""
    matrix.repartition(5).write.parquet(path := str(tmp_path / "matrix"))
    expected = json.loads(
        subprocess.check_output(
            [sys.executable, "-c", script, path], cwd=Path(__file__).parents[1]
        )
    )
    for model in (fitted_forest, full_models["forest"]):
        assert (
            sorted(row.prediction for row in model.predict(split(matrix)[1]).collect())
            == expected
        )
        assert model.training_partitions == settings.training_partitions(
            matrix.sparkSession
        )


def test_all_four_models_beat_mean_baseline(matrix, sides, baseline_mae):
    result = backtests.compare_models(
        matrix, build_standard_ensembles(NUM_TREES)
    ).toPandas()
    assert sorted(result.model_name) == ["boost_a", "boost_b", "boost_c", "forest"]
    assert result.hit_pct.is_monotonic_decreasing and result.mae.is_unique
    assert (result.mae <= 0.7 * baseline_mae).all()
    assert set(zip(result.train_rows, result.test_rows)) == {tuple(map(len, sides))}


def test_predictions_ignore_test_targets_and_row_order(matrix, sides, baseline_mae):
    result = (
        backtests.predicted_grids(matrix, forest(NUM_TREES))
        .toPandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )
    assert result[[*KEY_COLUMNS, "target"]].equals(sides[1][[*KEY_COLUMNS, "target"]])
    assert (result.prediction - result.target).abs().mean() <= 0.7 * baseline_mae
    ordered = result.sort_values(["prediction", "driver", "team_name"])
    assert (
        ordered.predicted_rank == ordered.groupby(list(WEEKEND_KEY)).cumcount() + 1
    ).all()

    perturbed_df = matrix.withColumn(
        "target", F.expr("if(split_name = 'test', -target, target)")
    ).repartition(3)
    rerun = (
        backtests.predicted_grids(perturbed_df, forest(NUM_TREES))
        .toPandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )
    assert np.allclose(rerun.prediction, result.prediction)


def test_ridge_matches_closed_form_solution(matrix, sides):
    constant_columns = {
        "track_street": F.lit(1),
        "session_rank_ss": F.lit(None).cast("double"),
    }
    train, test = (pdf.assign(track_street=1, session_rank_ss=np.nan) for pdf in sides)
    mean = train[list(FEATURES)].mean()
    std = train[list(FEATURES)].std(ddof=0).replace(0, np.nan)
    x, x_test = (
        ((pdf[list(FEATURES)] - mean) / std).fillna(0).to_numpy()
        for pdf in (train, test)
    )
    weights = np.linalg.solve(x.T @ x + np.eye(len(FEATURES)), x.T @ train.target)
    result = (
        ridge.ridge_predictions(matrix.withColumns(constant_columns))
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    assert np.allclose(
        result.prediction, train.target.mean() + x_test @ weights, rtol=0, atol=1e-8
    )


def test_ridge_predicts_constant_target_exactly(matrix):
    result = ridge.ridge_predictions(matrix.withColumn("target", F.lit(3.0)))
    assert to_tuples(result.select("prediction").distinct()) == [(3.0,)]


def test_feature_equal_to_target_has_highest_gain(spark, matrix):
    leaky_df = split(matrix)[0].withColumn("max_speed_st", F.col("target"))
    gains_df = importance.gain_importances(
        spark, {"forest": TrainingSet(leaky_df, FEATURES).fit(forest(NUM_TREES))}
    )
    assert gains_df.agg(F.sum("importance")).first()[0] == pytest.approx(1)
    top_features = importance.top_features(gains_df).orderBy("place").collect()
    assert [row.place for row in top_features] == list(range(1, 11)) and top_features[
        0
    ].feature == "max_speed_st"


def test_permutation_importance_is_highest_for_form_and_zero_for_constant_feature(
    matrix, sides, fitted_forest
):
    test_df = split(matrix)[1].withColumn("session_rank_fp1", F.lit(5.0))
    result = (
        importance.permutation_importance(fitted_forest, test_df)
        .toPandas()
        .set_index("feature")
    )
    expected_mae = (
        fitted_forest.predict(test_df)
        .selectExpr("avg(abs(prediction - target))")
        .first()[0]
    )
    assert (
        set(result.index) == set(FEATURES) and (result.test_rows == len(sides[1])).all()
    )
    assert np.allclose(result.base_mae, expected_mae)
    assert result.mae_increase["session_rank_fp1"] == pytest.approx(0, abs=1e-9)
    assert result.mae_increase.idxmax() == "recent_q_form"


def test_baseline_and_contributions_sum_to_prediction(matrix, sides, fitted_forest):
    result = explanation.explain_predictions(fitted_forest, split(matrix)[1]).toPandas()
    totals = result.groupby(
        [*KEY_COLUMNS, "prediction", "baseline"], as_index=False
    ).contribution.sum()
    assert len(totals) == len(sides[1]) and len(result) == len(totals) * len(FEATURES)
    assert np.allclose(totals.baseline + totals.contribution, totals.prediction)
    assert (
        result.contribution.abs().groupby(result.feature).mean().idxmax()
        == "recent_q_form"
    )
    assert (
        result.feature_value.isna().sum() == sides[1][list(FEATURES)].isna().sum().sum()
    )


def test_walk_forward_trains_on_earlier_seasons_only(matrix):
    result = backtests.walk_forward(matrix, forest(NUM_TREES)).toPandas()
    seasons = matrix.select("season").toPandas().season
    assert list(result.season) == sorted(set(seasons))[1:]
    assert list(result.train_rows) == [
        (seasons < season).sum() for season in result.season
    ]
    assert (result.mae <= 0.7 * result.baseline_mae).all()


def test_tuning_evaluates_only_best_hyperparameters_on_test_set(matrix, baseline_mae):
    result = backtests.tune_forest(matrix).toPandas()
    assert sorted(zip(result.max_depth, result.trees)) == [
        (depth, trees) for depth in (2, 4, 6) for trees in (50, 150)
    ]
    assert list(result.index[result.chosen]) == [result.validation_mae.idxmin()]
    assert result.test_mae.notna().equals(result.chosen)
    assert result.test_mae.max() <= 0.7 * baseline_mae


def test_training_error_decreases_with_each_boosted_tree(matrix, baseline_mae):
    result = backtests.boosting_error_curve(matrix, build_booster(NUM_TREES)).toPandas()
    assert list(result.tree_count) == list(range(1, NUM_TREES + 1))
    assert result.train_rmse.is_monotonic_decreasing and np.allclose(
        result.baseline_mae, baseline_mae
    )
    assert result.test_mae.iloc[-1] <= 0.7 * baseline_mae


def test_leakage_check_detects_target_leakage(matrix):
    leaky_df = matrix.withColumn("max_speed_st", F.col("target"))
    mae = {
        row.model_name: row.mae
        for row in backtests.check_leakage(leaky_df, forest(NUM_TREES)).collect()
    }
    assert mae["all_features"] < mae["early_features"] / 2


def test_per_series_forests_beat_series_mean_baseline(matrix, sides):
    result = (
        per_series.per_series_backtest(matrix)
        .toPandas()
        .set_index("series_id")
        .sort_index()
    )
    train, test = (
        pdf[pdf.series_id.isin(set(sides[0].series_id) & set(sides[1].series_id))]
        for pdf in sides
    )
    assert list(result.train_rows) == list(train.groupby("series_id").size())
    assert list(result.test_rows) == list(test.groupby("series_id").size())
    baseline_errors = (
        test.target - test.series_id.map(train.groupby("series_id").target.mean())
    ).abs()
    assert np.allclose(
        result.baseline_mae, baseline_errors.groupby(test.series_id).mean()
    )
    assert result.mae @ result.test_rows <= 0.8 * result.baseline_mae @ result.test_rows


def test_per_series_predictions_match_for_single_task_and_distributed_training(
    matrix, configure
):
    single_task_rows = sorted(
        to_tuples(per_series.predict_per_series(matrix, trees=20))
    )
    configure(settings.MAX_GROUP_ROWS, 300)
    assert (
        sorted(to_tuples(per_series.predict_per_series(matrix, trees=20)))
        == single_task_rows
    )

    picks = pd.DataFrame(
        single_task_rows, columns=[*KEY_COLUMNS, "target", "prediction"]
    )
    picks = (
        picks.sort_values(["prediction", "driver", "team_name"])
        .groupby(list(WEEKEND_KEY))
        .head(1)
    )
    hits = dict(
        to_tuples(
            per_series.per_series_backtest(matrix, trees=20).select("series_id", "hits")
        )
    )
    assert hits == (picks.target == 1).groupby(picks.series_id).sum().to_dict()


def test_histogram_based_trees_match_exhaustive_search():
    rng = np.random.default_rng(4)
    columns = rng.integers(0, 6, (3, 200))
    target = rng.normal(size=200)
    weights = rng.integers(1, 4, (2, 200)).astype(float)
    model = Forest.seeded(columns.T, trees=2)
    for _ in range(3):
        model = model.deepened(model.histograms(columns.T, target, weights))
    expected = np.mean(
        [
            predict_with_exhaustive_tree(columns, target, weight, depth=3)
            for weight in weights
        ],
        axis=0,
    )
    assert np.allclose(model.predict(columns.T), expected)


def test_bootstrap_weights_have_unit_mean_and_variance():
    weights = bootstrap_weights(
        np.random.default_rng(1).integers(-(2**63), 2**63, 1000), trees=100
    )
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.02)


def test_predictions_are_unchanged_after_model_save_and_load(
    spark, data_dir, baseline_mae
):
    result = models.score_with_saved_model(spark, data_dir).toPandas()
    assert set(result.season) == {2025, 2026}
    assert np.allclose(
        result.prediction, result.prediction_before_saving, rtol=0, atol=1e-9
    )
    assert (result.prediction - result.target).abs().mean() <= 0.7 * baseline_mae


def test_load_ignores_partially_saved_model_version(warehouse, fitted_forest):
    versions = warehouse.models("example")
    ModelBundle({"forest": fitted_forest}).save(versions)
    failing_df = warehouse.spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        ModelBundle({"other": fitted_forest}, codes=failing_df).save(versions)
    loaded = ModelBundle.load(versions)
    assert (
        list(loaded.models) == ["forest"]
        and loaded.models["forest"].features == FEATURES
    )


@pytest.mark.parametrize(
    "query", [models.upcoming_pole_forecast, live.stream_pole_forecast]
)
def test_forecast_beats_mean_baseline_and_covers_upcoming_weekends(
    spark, data_dir, forecast_rows, query
):
    result = query(spark, data_dir).toPandas()
    assert result.prediction.notna().all() and result.season.min() == 2025
    if "upcoming" in result:
        assert result.upcoming.any() and result.target[result.upcoming].isna().all()
    labelled = result[[*DRIVER_WEEKEND_KEY, "prediction"]].merge(forecast_rows)
    training_mean = forecast_rows.target[forecast_rows.season < 2025].mean()
    assert (labelled.prediction - labelled.target).abs().mean() <= 0.7 * (
        labelled.target - training_mean
    ).abs().mean()


def test_pole_probabilities_sum_to_one_and_beat_uniform_baseline(spark, data_dir):
    result = models.pole_probabilities(spark, data_dir)
    pdf = result.toPandas()
    assert (
        np.allclose(pdf.groupby(list(WEEKEND_KEY)).pole_probability.sum(), 1)
        and (pdf.pole_probability > 0).all()
    )
    assert pdf.upcoming.any() and pdf.on_pole[pdf.upcoming].isna().all()
    pdf["equal"] = 1 / pdf.groupby(list(WEEKEND_KEY)).driver.transform("size")
    poles = (
        pdf[pdf.on_pole == 1]
        .groupby(list(WEEKEND_KEY))[["pole_probability", "equal"]]
        .sum()
    )
    log_loss, uniform_log_loss = -np.log(poles).mean()
    assert log_loss <= 0.7 * uniform_log_loss
    assert to_tuples(chances.mean_log_loss(result)) == [
        pytest.approx((len(poles), log_loss, uniform_log_loss))
    ]


@pytest.mark.parametrize("side", ["train", "test"])
def test_results_are_empty_when_either_split_is_empty(matrix, side):
    df = matrix.where(F.col("split_name") == side)
    model = TrainingSet(split(df)[0], FEATURES).fit(forest(2))
    results = [
        backtests.compare_models(df, {"forest": forest(2)}),
        backtests.predicted_grids(df, forest(2)),
        backtests.boosting_error_curve(df, build_booster(2)),
        ridge.ridge_predictions(df),
        per_series.per_series_backtest(df),
        importance.permutation_importance(model, split(df)[1]),
        explanation.explain_predictions(model, split(df)[1]),
    ]
    assert [result.count() for result in results] == [0] * len(results)
