"""Compare the generic operators with brute-force results on both the small-group and skewed-group code paths."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.operators import groups
from gridcast.operators.components import connected_components
from gridcast.operators.effects import fit_subject_effects
from gridcast.operators.groups import (
    SkewedGroupOperations,
    WindowGroupOperations,
    split_by_group_size,
)
from gridcast.operators.joins import null_safe_join
from gridcast.operators.permutation import permute_cyclically
from gridcast.operators.reshape import from_records
from tests.brute_force import solve_dense_effects
from tests.compare import assert_same_rows, to_tuples

parametrize_group_strategies = pytest.mark.parametrize(
    "way", [WindowGroupOperations(), SkewedGroupOperations()], ids=["whole", "sliced"]
)


@pytest.fixture(scope="module")
def records():
    """Return (key, position, value) tuples where 'a' is a hot key with long runs of null values."""
    rng = random.Random(1)
    return [
        (
            (
                rng.choice(["a"] * 8 + ["b", None]),
                position,
                rng.choice([None] * 3 + [1.0, 2.0, position / 7]),
            )
            if not 100 <= position < 250
            else ("a", position, None)
        )
        for position in range(400)
    ]


@pytest.fixture
def rows(spark, records, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return from_records(spark, records, "key string, position int, value double")


def filter_group_values(records, key, predicate=lambda pos: True):
    return [
        value
        for row_key, pos, value in records
        if row_key == key and value is not None and predicate(pos)
    ]


@parametrize_group_strategies
def test_spread_adds_group_aggregate_to_each_row(way, rows, records):
    result = way.spread(rows, ["key"], {"top": F.max("value")})
    assert_same_rows(
        to_tuples(result),
        [(*record, max(filter_group_values(records, record[0]))) for record in records],
    )


@parametrize_group_strategies
def test_row_number(way, rows, records):
    expected = [
        (key, pos, value, sum(k == key and p <= pos for k, p, _ in records))
        for key, pos, value in records
    ]
    assert_same_rows(
        to_tuples(way.row_number(rows, ["key"], ["position"], "number")), expected
    )


@parametrize_group_strategies
def test_dense_rank(way, rows, records):
    expected = [
        (
            key,
            pos,
            value,
            (
                None
                if value is None
                else sorted(set(filter_group_values(records, key))).index(value) + 1
            ),
        )
        for key, pos, value in records
    ]
    assert_same_rows(
        to_tuples(way.dense_rank(rows, ["key"], "value", "rank")), expected
    )


@parametrize_group_strategies
def test_neighbours_adds_previous_and_next_non_null_values(way, rows, records):
    def find_neighbours(key, pos):
        before = filter_group_values(records, key, lambda p: p < pos)
        after = filter_group_values(records, key, lambda p: p > pos)
        return before[-1] if before else None, after[0] if after else None

    expected = [
        (key, pos, value, *find_neighbours(key, pos)) for key, pos, value in records
    ]
    assert_same_rows(
        to_tuples(way.neighbours(rows, ["key"], ["position"], "value")), expected
    )


def test_split_by_group_size_preserves_all_rows(rows, records, monkeypatch):
    assert split_by_group_size(rows, ["key"])[1] is None
    monkeypatch.setattr(groups, "MAX_CROWDED_GROUPS", 1)
    small_df, skewed_df = split_by_group_size(rows, ["key"], max_rows=1)
    assert {key for key, _, _ in to_tuples(skewed_df)} == {"a"}
    assert_same_rows(to_tuples(small_df) + to_tuples(skewed_df), records)


def test_null_safe_join_uses_skew_join_for_hot_key_when_broadcast_is_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(50_000).selectExpr(
        "id", "if(id % 10 = 0, nullif(id, 10), 1) AS key"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_cyclic_permutation_forms_single_cycle_over_all_rows(spark, size):
    permutation = dict(
        to_tuples(permute_cyclically(spark.range(size), ["id"], "id", seed=1))
    )
    visited = [0]
    for _ in range(size):
        visited.append(permutation[visited[-1]])
    assert len(permutation) == size and sorted(visited[1:]) == list(range(size))


@pytest.mark.parametrize("max_rows", [1000, 20], ids=["in tasks", "by joins"])
def test_connected_components(spark, configure, max_rows):
    configure(settings.MAX_GROUP_ROWS, max_rows)
    rng = random.Random(2)
    nodes = rng.sample([f"n{number:02d}" for number in range(40)], 40)
    edges = [(1, *edge) for edge in zip(nodes, nodes[1:]) if edge[0] != nodes[30]]
    edges += [
        (1, "alone", "alone"),
        *((2, rng.choice(nodes[:12]), rng.choice(nodes[:12])) for _ in range(8)),
    ]

    components = defaultdict(set)
    for graph, left, right in edges:
        merged = components[graph, left] | components[graph, right] | {left, right}
        components.update({(graph, node): merged for node in merged})
    result = connected_components(
        from_records(spark, edges, "graph int, a string, b string"), "graph", "a", "b"
    )
    assert_same_rows(
        to_tuples(result),
        [(*node, min(members), len(members)) for node, members in components.items()],
    )


@pytest.mark.parametrize("max_rows", [1000, 5], ids=["in tasks", "by joins"])
def test_subject_effects(spark, configure, max_rows):
    configure(settings.MAX_GROUP_ROWS, max_rows)
    rng = random.Random(3)
    observations = [
        (1, rng.choice("abcde"), rng.choice("abx"), rng.gauss(0, 1)) for _ in range(60)
    ]
    observations += [(2, "a", "x", 3.0), (3, "a", "x", 0.0)]
    df = from_records(
        spark, observations, "problem int, subject string, context string, value double"
    )
    result = fit_subject_effects(
        df, "problem", "subject", "context", "value", penalty=5.0
    )
    assert_same_rows(to_tuples(result), solve_dense_effects(observations, penalty=5.0))
