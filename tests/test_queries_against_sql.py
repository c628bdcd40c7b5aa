"""Check that every query with a reference SQL equivalent returns the same columns and rows as DuckDB."""

from functools import partial

import pytest

from gridcast import settings
from gridcast.queries import (
    features_sql,
    history_sql,
    ingest_sql,
    insights_sql,
    models_sql,
    pace_sql,
    quality_sql,
    scoring_sql,
)
from gridcast.queries.catalog import QUERIES
from tests.compare import assert_matches_sql

_MODULES = (
    ingest_sql,
    quality_sql,
    pace_sql,
    history_sql,
    features_sql,
    models_sql,
    scoring_sql,
    insights_sql,
)
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _MODULES
    if hasattr(module, name.upper())
}

# Together, these queries cover every step that has a separate code path for skewed groups.
_SIZE_AWARE_QUERIES = (
    "ingest_laps",
    "session_load_report",
    "quick_laps",
    "quick_limit_impact",
    "lap_weather",
    "enriched_laps",
    "feature_table_with_gaps",
    "pre_qualifying_features",
    "predicted_order",
    "driver_season_summary",
    "teammate_components",
)


def check(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_data(spark, data_dir, side_by_side, name):
    side_by_side(partial(check, spark, data_dir))


@pytest.mark.parametrize(
    "name", [name for name in SQL_BY_QUERY if name not in _SIZE_AWARE_QUERIES]
)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, side_by_side, name):
    side_by_side(partial(check, spark, odd_dir))


@pytest.mark.parametrize("name", _SIZE_AWARE_QUERIES)
def test_query_matches_sql_on_edge_cases_with_small_and_skewed_groups(
    spark, odd_dir, configure, side_by_side, name
):
    configure(settings.MAX_GROUP_ROWS, 45)
    side_by_side(partial(check, spark, odd_dir))
