"""Distributed connected components for a single large graph with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.key_tables import repartition_by_cores, materialize_key_table
from gridcast.operators.components import label_components
from gridcast.scratch import Succession

_EDGE_COLUMNS = ["node", "parent", "moving"]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for nodes where the two differ.

    ``edges_df`` is a two-column edge list. In a graph of duplicates, most nodes are leaves whose only edge leads to a
    smaller id. Leaves connect no other nodes, so they skip the iterations and get their parent's component in a single
    final join.
    """
    nodes_df = materialize_key_table(
        _group_by_node(reduce_hub_edges(edges_df)), "nodes"
    )
    parent_edges_df = nodes_df.select(
        "node", F.explode("parents").alias("parent"), "is_leaf"
    )
    internal_df = _contract_edges(
        parent_edges_df.filter(~F.col("is_leaf")).select("node", "parent", F.lit(True))
    )
    leaves_df = parent_edges_df.filter("is_leaf").join(
        internal_df.toDF("parent", "component"), "parent", "left"
    )
    return materialize_key_table(
        internal_df.union(leaves_df.select("node", F.coalesce("component", "parent"))),
        "components",
    )


def _group_by_node(edges_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`reduce_hub_edges` into one row per node, with ``parents`` and ``is_leaf``."""
    parent_as_node = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    endpoints_df = edges_df.select(
        F.inline(F.array(F.struct("node", "parent"), parent_as_node))
    )
    return endpoints_df.groupBy("node").agg(
        F.collect_set("parent").alias("parents"),
        ((F.size(F.collect_set("parent")) == 1) & F.every(F.isnotnull("parent"))).alias(
            "is_leaf"
        ),
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for each node that has a parent, using pointer jumping.

    Every edge points from a node to a parent with a smaller id. Each iteration redirects edges to their grandparents,
    repartitions by node and merges within each partition. This spreads a large component's edges across all tasks,
    and the only join on their shared parent is one that adaptive query execution splits when skewed. Each iteration
    halves the path lengths, and the edge count never grows.
    """
    checkpointer = Succession("stars")
    stars_df = checkpointer.replace(_merge_by_node_partition(edges_df))
    while not stars_df.filter("moving").isEmpty():
        grandparents_df = stars_df.filter("at_home").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        redirected_df = stars_df.join(grandparents_df, "parent", "left").select(
            "node",
            F.coalesce("grandparent", "parent"),
            F.isnotnull("grandparent") | ~F.col("at_home"),
        )
        stars_df = checkpointer.replace(_merge_by_node_partition(redirected_df))
    return stars_df.select(
        F.col("node").alias("id"), F.col("parent").alias("component")
    )


def reduce_hub_edges(edges_df: DataFrame) -> DataFrame:
    """Reduce the graph to at most one edge per ``node`` per partition, preserving its connected components.

    Output edges point from ``node`` to a ``parent`` with a smaller id. A node can have any number of smaller
    neighbours, so the input edges are partitioned by both endpoints to avoid skew.
    """
    directed_df = edges_df.select(
        F.greatest(*edges_df.columns), F.least(*edges_df.columns), F.lit(True)
    )
    return _merge_within_partitions(directed_df, "node", "parent").select(_EDGE_COLUMNS)


def _merge_by_node_partition(edges_df: DataFrame) -> DataFrame:
    """Repartition edges by node and merge them within each partition.

    ``at_home`` marks an edge produced in its node's own partition, so each node has at most one such edge.
    """
    return repartition_by_cores(_merge_within_partitions(edges_df, "node"))


def _merge_within_partitions(edges_df: DataFrame, *partition_cols: str) -> DataFrame:
    partitioned_df = (
        edges_df.toDF(*_EDGE_COLUMNS)
        .filter(F.col("node") != F.col("parent"))
        .repartition(*partition_cols)
    )
    return partitioned_df.mapInArrow(
        _merge_edge_batches, "node long, parent long, at_home boolean, moving boolean"
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        node, parent, is_active = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        ids, endpoint_idx = np.unique(
            np.concatenate([node, parent]), return_inverse=True
        )
        roots = ids[label_components(len(ids), *np.split(endpoint_idx, 2))]
        ids, roots = ids[ids != roots], roots[ids != roots]
        yield pa.record_batch(
            {
                "node": ids,
                "parent": roots,
                "at_home": np.isin(ids, node),
                "moving": np.full(len(ids), is_active.any()),
            }
        )
