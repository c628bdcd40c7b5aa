"""Node-level access to a fitted MLlib forest, for computations that need a row's full decision path."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.models.ensembles import RankModel, with_feature_vector
from gridcast.scratch import new_scratch_path
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)


class Nodes(NamedTuple):
    """All nodes of a forest as parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray


def read_nodes(spark: SparkSession, forest: RandomForestRegressionModel) -> Nodes:
    """Save the forest and read its nodes back, since Python can only access internal nodes in the saved model.

    The number of nodes collected is bounded by the tree count and depth.
    """
    path = new_scratch_path(spark, "forest")
    forest.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = sorted(node_rows, key=lambda node: (node.treeID, node.id))
    index_by_id = {(node.treeID, node.id): index for index, node in enumerate(nodes)}
    return Nodes(
        roots=np.array([index for index, node in enumerate(nodes) if node.id == 0]),
        value=np.array([node.prediction for node in nodes]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [next(iter(node.split.leftCategoriesOrThreshold), 0.0) for node in nodes]
        ),
        left=np.array(
            [
                index_by_id.get((node.treeID, node.leftChild), index)
                for index, node in enumerate(nodes)
            ]
        ),
        right=np.array(
            [
                index_by_id.get((node.treeID, node.rightChild), index)
                for index, node in enumerate(nodes)
            ]
        ),
    )


def predict_at_depths(
    model: RankModel, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add a ``predictions`` array with the forest's prediction when its trees are truncated at each of ``depths``."""
    nodes = read_nodes(df.sparkSession, model.regressor)

    @F.pandas_udf("array<double>")
    def predictions_udf(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _mean_predictions_by_depth(nodes, np.stack(vectors), max(depths))[
                    :, list(depths)
                ]
            )
        )

    features_df = with_feature_vector(df, model.features)
    return features_df.withColumn(
        "predictions", predictions_udf(vector_to_array("features"))
    ).drop("features")


def _mean_predictions_by_depth(
    nodes: Nodes, vectors: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return each row's node value averaged over the trees, at every depth from 0 to ``max_depth``."""
    row_ids = np.arange(len(vectors))
    totals = np.zeros((max_depth + 1, len(vectors)))
    for root in nodes.roots:
        node = np.full(len(vectors), root)
        for total in totals:
            total += nodes.value[node]
            node = np.where(
                vectors[row_ids, nodes.feature[node]] <= nodes.threshold[node],
                nodes.left[node],
                nodes.right[node],
            )
    return totals.T / len(nodes.roots)
