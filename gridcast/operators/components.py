"""Connected components for many independent graphs, a few of which may be very large."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.groups import split_by_group_size
from gridcast.operators.joins import null_safe_join
from gridcast.scratch import Succession, materialize
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)


def connected_components(
    df: DataFrame, graph_col: str, node_col: str, neighbour_col: str
) -> DataFrame:
    """Return one row per node with ``component`` (the smallest node in its component) and ``component_size``.

    Edges are undirected and scoped to their ``graph_col`` value. An isolated node is represented by a self-loop.
    Graphs with few edges are solved within a single task; larger ones are contracted with iterative joins.
    """
    edges = materialize(
        df.select(graph_col, node_col, neighbour_col)
        .toDF("graph", "node", "other")
        .distinct(),
        "links",
    )
    small_df, skewed_df = split_by_group_size(edges, ["graph"])
    schema = edges.withColumnRenamed("other", "component").schema.add(
        "component_size", "long"
    )
    components = small_df.groupBy("graph").applyInPandas(_solve_in_task, schema)
    if skewed_df is not None:
        components = components.unionByName(_solve_by_joins(skewed_df))
    return components.toDF(graph_col, node_col, "component", "component_size")


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0, 1, ... with the smallest node in their component, given edges between ``src`` and ``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _solve_in_task(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["node"], edges["other"]]), sort=True)
    root = label_components(len(nodes), *np.split(codes, 2))
    return pd.DataFrame(
        {
            "graph": edges["graph"].iloc[0],
            "node": nodes,
            "component": nodes[root],
            "component_size": np.bincount(root)[root],
        }
    )


def _solve_by_joins(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps until every component is a star centred on its smallest node.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
    logarithmically with graph size, regardless of diameter, and the number of edges never increases.
    """
    nodes = _symmetrize_edges(edges).select("graph", "node").distinct()
    checkpointer = Succession("stars")
    star_edges = checkpointer.replace(
        _symmetrize_edges(edges).where(F.col("node") > F.col("other")).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = checkpointer.replace(
            _small_star(checkpointer.replace(_large_star(star_edges)))
        )
    labelled = null_safe_join(nodes, star_edges, ["graph", "node"]).select(
        "graph", "node", F.coalesce("other", "node").alias("component")
    )
    labelled = materialize(labelled, "components")
    sizes = labelled.groupBy("graph", "component").agg(
        F.count("*").alias("component_size")
    )
    return null_safe_join(labelled, sizes, ["graph", "component"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("graph", "other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("graph", "node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return null_safe_join(edges, min_neighbours, ["graph", "node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return (
        edges_to_larger.select("graph", "other", "least")
        .toDF(*edges.columns)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select("graph", src_node, "least")
        .toDF(*edges.columns)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("graph", "node")
    degrees = by_node.agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    return degrees.where(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
