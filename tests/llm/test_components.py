"""Tests for connected components on skewed graphs, where one hub node has most of the edges."""

import random

import pytest
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components, reduce_hub_edges
from gridcast.scratch import Succession
from tests.compare import to_tuples

NODE_COUNT = 3000


def make_star_graph(spark, hub):
    return spark.range(NODE_COUNT).select("id", F.lit(hub).cast("long").alias("hub"))


@pytest.mark.parametrize("hub", [NODE_COUNT // 2, NODE_COUNT - 1])
def test_hub_keeps_at_most_one_edge_per_partition(spark, configure, hub):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    max_degree = (
        reduce_hub_edges(make_star_graph(spark, hub))
        .groupBy("node")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert 1 < max_degree <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_star_graph_spanning_partitions_is_one_component(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert sorted(
        to_tuples(connected_components(make_star_graph(spark, NODE_COUNT // 2)))
    ) == [(node, 0) for node in range(1, NODE_COUNT)]


def test_leaf_nodes_are_excluded_from_iterations(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_counts = []
    original_replace = Succession.replace

    def replace_and_count(checkpointer, df):
        row_counts.append((checkpoint_df := original_replace(checkpointer, df)).count())
        return checkpoint_df

    monkeypatch.setattr(Succession, "replace", replace_and_count)
    chain_with_leaves_df = spark.range(1, NODE_COUNT).selectExpr(
        "id", "if(id < 10, id - 1, id % 10) AS other"
    )
    assert sorted(to_tuples(connected_components(chain_with_leaves_df))) == [
        (node, 0) for node in range(1, NODE_COUNT)
    ]
    assert max(row_counts) < NODE_COUNT / 10


def test_labels_by_min_node_with_duplicate_edges_reversed_edges_and_self_loops(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    labels = list(range(200))
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = [low if label == high else label for label in labels]
    edges += [(right, left) for left, right in edges[:40]] + [
        (node, node) for node in range(0, 200, 7)
    ]
    result = connected_components(spark.createDataFrame(edges, "id long, other long"))
    assert sorted(to_tuples(result)) == [
        (node, label) for node, label in enumerate(labels) if node != label
    ]
