"""Test invariants shared by all catalog queries, including those whose output depends on a fitted model."""

import inspect
import math

import pytest

from gridcast.queries import live, models
from gridcast.queries.catalog import QUERIES
from gridcast.sources.schemas import INPUT_SCHEMAS
from tests import odd_tables

MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == models.__name__ or query is live.stream_pole_forecast
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(input_dir, {name: [] for name in INPUT_SCHEMAS})
    return str(input_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, side_by_side, name):
    def check(name):
        fixed_row_counts = {"feature_target_correlation": 36, "quick_limit_impact": 30}
        assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
            name, 0
        )

    side_by_side(check)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_query_handles_edge_case_tables(spark, odd_dir, side_by_side, name):
    def check(name):
        query_kwargs = (
            {"trees": 3}
            if "trees" in inspect.signature(QUERIES[name]).parameters
            else {}
        )
        rows = QUERIES[name](spark, odd_dir, **query_kwargs).collect()
        assert rows and len(set(rows)) == len(rows)
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        )

    side_by_side(check)
