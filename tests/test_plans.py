"""Tests for physical plan properties that affect performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridcast.plans import lap_feed
from gridcast.plans.features import FeatureSources, feature_table
from gridcast.queries.catalog import QUERIES
from gridcast.sources.inputs import Inputs


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["feature_table", "pre_qualifying_features", "enriched_laps", "lap_weather"]
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_session_metrics_and_pivot_share_one_shuffle_of_stints(
    spark, data_dir, plan_of
):
    assert (
        plan_of(QUERIES["session_metrics_wide"](spark, data_dir)).count("Exchange") == 2
    )


def test_wide_rows_shuffle_three_times_and_history_features_share_one_shuffle(
    spark, data_dir, plan_of
):
    sources = FeatureSources.read(Inputs(spark, data_dir))
    lookups = {
        name: F.broadcast(getattr(sources, name))
        for name in ("track_types", "team_slugs")
    }
    plan = plan_of(feature_table(replace(sources, **lookups)))
    wide_rows_plan = plan[: plan.index("Window [dense_rank(best_lap")]
    assert wide_rows_plan.count("Exchange") == 3
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(series_id#\w+, driver#", wide_rows_plan
            )
        )
        == 1
    )
    assert plan.count("raw_laps.parquet") == 1


def test_lap_load_has_no_join_and_pushes_down_season_filter(spark, data_dir, plan_of):
    feeds = Inputs(spark, data_dir).tables("event_schedule", "lap_feed", "weather_feed")
    plan = plan_of(lap_feed.storable_laps(*feeds))
    assert "Join" not in plan
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\(season", plan)) == 3


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["pole_sitters"](spark, data_dir))
    assert "EqualTo(session_type,Q)" in plan and "sector1_time" not in plan
    assert not re.search(
        "compound|humidity|wins", plan_of(QUERIES["feature_table"](spark, data_dir))
    )


@pytest.mark.parametrize("name", ["fastest_lap_rows", "pick_hit_curve"])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, data_dir))
    )
