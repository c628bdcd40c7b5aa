"""Train random forests on large tables, producing the same trees as MLlib's ``RandomForestRegressor``.

MLlib adds every row, sampled or not, to every feature's histogram at each level of each tree. This module runs one job
per level for all trees and counts only the sampled rows on the smaller side of each split, several features at a time.

Bins and bootstrap samples match MLlib's. Ties between splits are resolved by taking the first.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.models.binning import Binning, fit_binning
from gridcast.models.boosted_trees import (
    Tree,
    to_mllib_model,
    has_supported_tree_params,
)
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

# A partition's packed bins, targets and bootstrap sample counts (indexed by tree, then row).
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def supports_block_bagging(estimator: Estimator) -> bool:
    """Return whether the estimator is a bootstrapped forest of shallow trees that uses all features at each split."""
    return (
        isinstance(estimator, RandomForestRegressor)
        and has_supported_tree_params(estimator)
        and estimator.getBootstrap()
    )


def fit_forest(
    df: DataFrame, num_rows: int, forest: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Fit the forest in one pass per level. ``df`` must have ``features`` and ``target``, in bounded partitions."""
    binning = fit_binning(df, num_rows, forest.getMaxBins(), forest.getSeed())
    make_tree = partial(
        Tree,
        binning,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
        scale=1.0,
        weight=1.0,
    )
    trees = [make_tree() for _ in range(forest.getNumTrees())]
    array_df = df.select(
        vector_to_array("features").alias("features"), F.col("target").cast("double")
    )
    packed_df = array_df.mapInArrow(partial(_pack_partition, binning), "block binary")
    counts_df = _draw_bootstrap_samples(df, forest).mapInArrow(
        _count_draws, "repeats binary"
    )
    blocks = (
        packed_df.rdd.zip(counts_df.rdd)
        .flatMap(partial(_unpack_block, len(trees)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        while active_trees := {
            index: tree for index, tree in enumerate(trees) if tree.to_measure
        }:
            for index, histograms in _summed_histograms(blocks, active_trees):
                trees[index].deepen(histograms)
    finally:
        blocks.unpersist()
    return to_mllib_model(df.sparkSession, forest, RandomForestRegressionModel, trees)


def _draw_bootstrap_samples(df: DataFrame, forest: RandomForestRegressor) -> DataFrame:
    """Return one ``slot`` (``row * trees + tree``) per bootstrap draw, in ascending order within each partition.

    Only the JVM's ``sampleByKey`` reproduces MLlib's samples. Any other Spark sampler would change the model.
    """
    spark = df.sparkSession
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    exploded_df = df.select(
        F.explode(F.array_repeat(F.lit(True), forest.getNumTrees()))
    )
    slots = (
        getattr(exploded_df._jdf, "as")(encoders.BOOLEAN()).javaRDD().zipWithUniqueId()
    )
    sampled_slots = slots.sampleByKey(
        True, {True: forest.getSubsamplingRate()}, forest.getSeed() + 1
    ).values()
    ids = DataFrame(
        spark._jsparkSession.createDataset(sampled_slots.rdd(), encoders.LONG()).toDF(),
        spark,
    )
    return ids.selectExpr(f"value DIV {slots.getNumPartitions()} AS slot")


def _count_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode a partition's sample counts as one byte per slot, up to the last sampled slot."""
    sample_counts = bytearray(1)
    for batch in batches:
        # Draws for the same slot can span a batch boundary.
        batch_counts = np.bincount(
            batch["slot"].to_numpy() - (len(sample_counts) - 1), minlength=1
        )
        batch_counts[0] += sample_counts.pop()
        sample_counts += batch_counts.astype(np.uint8).tobytes()
    yield pa.record_batch({"repeats": [bytes(sample_counts)]})


def _pack_partition(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's bins and targets into one row, even if empty, so it can be zipped with its counts."""
    chunks = []
    for batch in filter(len, batches):
        features = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        chunks.append((binning.pack(features), batch["target"].to_numpy().copy()))
    yield pa.record_batch({"block": [pickle.dumps(chunks)]})


def _unpack_block(trees: int, pair: tuple) -> Iterator[_Block]:
    (packed,), (sample_counts,) = pair
    if chunks := pickle.loads(packed):
        bins, target = map(np.hstack, zip(*chunks))
        counts_by_row = np.frombuffer(
            sample_counts.ljust(len(target) * trees, b"\0"), np.uint8
        ).reshape(-1, trees)
        yield bins, target, np.ascontiguousarray(counts_by_row.T)


def _summed_histograms(
    blocks: RDD, trees: dict[int, Tree]
) -> list[tuple[int, np.ndarray]]:
    """Sum each tree's histograms on the executors, so the data collected to the driver does not grow with the table."""

    def compute_histograms(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
        bins, target, sample_counts = block
        return (
            (index, tree.histograms(bins, target, sample_counts[index]))
            for index, tree in trees.items()
        )

    return (
        blocks.flatMap(compute_histograms)
        .reduceByKey(add, min(len(trees), blocks.getNumPartitions()))
        .collect()
    )
