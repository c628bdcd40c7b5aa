"""Gradient boosting for large tables that produces the same trees as MLlib's ``GBTRegressor``.

MLlib allocates several objects per row for every level of every tree. This module bins the rows once and caches them
as columnar blocks. One job then aggregates a level's histograms for all models, and only for the smaller child of each
split: its sibling's histogram is derived by subtraction from the parent. Most trees need only one job for their first
two levels.

Binning and row sampling match MLlib. Ties between splits go to the first one, whereas in MLlib they depend on
floating-point rounding.
"""

import gc
import pickle
from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.models.binning import Binning, fit_binning
from gridcast.models.boosted_trees import (
    Tree,
    to_mllib_model,
    has_supported_tree_params,
)
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

# Refresh the cached residuals after this many trees. Between refreshes, each pass applies the newest trees on the fly.
_TREES_PER_CACHE = 3
# Each cached RDD derives from the previous one. After this many trees, rebuild it from the targets to truncate
# the lineage that is serialized with each task and recomputed after an executor loss.
_TREES_PER_LINEAGE = 10 * _TREES_PER_CACHE
# More GC-tracked objects than this means a Python worker has imported libraries; a pass leaves only a few hundred.
_MANY_OBJECTS = 20_000
# With more tasks than this, histograms are partially aggregated on the executors first.
_MAX_DIRECT_SUMS = 256


class _Block(NamedTuple):
    """One model's data for a partition: packed bins, residuals and, when subsampling, a row bitmask per tree."""

    bins: np.ndarray
    residuals: np.ndarray
    drawn: np.ndarray

    def after(self, trees: Sequence[Tree]) -> "_Block":
        """Return a block with these trees' predictions subtracted from the residuals and their bitmasks dropped."""
        residuals = self.residuals.copy()
        for tree in trees:
            residuals -= tree.contributions(self.bins)
        return self._replace(
            residuals=residuals, drawn=self.drawn[len(trees) :][:_TREES_PER_LINEAGE]
        )

    def histograms(self, trees: Sequence[Tree]) -> np.ndarray:
        """Compute the histograms that the last tree needs to grow its next level."""
        size = len(self.residuals)
        mask = (
            np.unpackbits(self.drawn[len(trees) - 1], count=size)
            if len(self.drawn)
            else np.ones(size, np.uint8)
        )
        return trees[-1].histograms(self.bins, self.residuals, mask, trees[:-1])


def supports_block_boosting(estimator: Estimator) -> bool:
    """Check for a ``GBTRegressor`` with shallow trees, plain squared loss and no feature subsampling."""
    return (
        isinstance(estimator, GBTRegressor)
        and has_supported_tree_params(estimator)
        and estimator.getLossType() == "squared"
        and estimator.getMaxIter() > 0
        and not estimator.isSet("validationIndicatorCol")
    )


def fit_boosters(
    train_df: DataFrame, size: int, boosters: Sequence[GBTRegressor]
) -> list[GBTRegressionModel]:
    """Fit the boosters in shared passes over ``size`` rows of ``features`` and ``target``.

    The input partitions must be bounded in size.
    """
    get_binning = cache(partial(fit_binning, train_df, size))
    binnings = [
        get_binning(booster.getMaxBins(), booster.getSeed()) for booster in boosters
    ]
    sample_flags = (
        _subsample_flags(booster).alias(f"drawn_{model_id}")
        for model_id, booster in enumerate(boosters)
    )
    blocks = (
        train_df.select(
            vector_to_array("features").alias("features"),
            F.col("target").cast("double"),
            *sample_flags,
        )
        .mapInArrow(partial(_pack_partition, binnings), "blocks binary")
        .rdd.map(lambda row: pickle.loads(row.blocks))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ensembles = list(map(_init_trees, boosters, binnings))
    try:
        _grow_ensembles(blocks, ensembles)
    finally:
        blocks.unpersist()
    spark = train_df.sparkSession
    return [
        to_mllib_model(spark, booster, GBTRegressionModel, trees)
        for booster, trees in zip(boosters, ensembles)
    ]


def _init_trees(booster: GBTRegressor, binning: Binning) -> list[Tree]:
    """Create the unfitted trees. The first fits the target; the rest fit the negative gradient (twice the residual)."""
    make_tree = partial(
        Tree, binning, booster.getMaxDepth(), booster.getMinInstancesPerNode()
    )
    gradient_trees = (
        make_tree(scale=2.0, weight=booster.getStepSize())
        for _ in range(1, booster.getMaxIter())
    )
    return [make_tree(scale=1.0, weight=1.0), *gradient_trees]


def _subsample_flags(booster: GBTRegressor) -> Column:
    """Build an array of per-tree flags marking whether the row is sampled. It is empty if subsampling is off."""
    rate = booster.getSubsamplingRate()
    seed = booster.getSeed()
    if rate == 1:
        return F.array().cast("array<boolean>")
    return F.array(
        *(
            F.rand(seed + tree_index + 1) < rate
            for tree_index in range(booster.getMaxIter())
        )
    )


def _pack_partition(
    binnings: Sequence[Binning], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into one block per model. Models with the same binning share their packed bins."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    table = pa.Table.from_batches(non_empty_batches)

    def to_matrix(name: str) -> np.ndarray:
        return (
            table[name]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(table), -1)
            .T
        )

    features = to_matrix("features")
    target = table["target"].to_numpy()
    unique_binnings = {id(binning): binning for binning in binnings}
    bins = {key: binning.pack(features) for key, binning in unique_binnings.items()}
    blocks = [
        (
            bins[id(binning)],
            target,
            np.packbits(np.ascontiguousarray(to_matrix(f"drawn_{model_id}")), axis=1),
        )
        for model_id, binning in enumerate(binnings)
    ]
    yield pa.record_batch({"blocks": [pickle.dumps(blocks)]})


def _grow_ensembles(blocks: RDD, ensembles: Sequence[list[Tree]]) -> None:
    """Grow each model's trees in batches, using the cached residuals of the preceding trees."""
    caches = []
    try:
        for start in range(0, max(map(len, ensembles)), _TREES_PER_CACHE):
            source, num_applied = (
                (caches[-1], start - _TREES_PER_CACHE)
                if start % _TREES_PER_LINEAGE
                else (blocks, 0)
            )
            caches.append(
                _update_cached_residuals(
                    source, [trees[num_applied:start] for trees in ensembles]
                )
            )
            _grow_tree_batch(caches[-1], ensembles, start)
            if len(caches) > 1:
                caches.pop(0).unpersist()
    finally:
        for cached_rdd in caches:
            cached_rdd.unpersist()


def _grow_tree_batch(blocks: RDD, ensembles: Sequence[list[Tree]], start: int) -> None:
    """Grow one batch of trees from index ``start``. A model that finishes a tree early moves on to its next one."""
    end = start + _TREES_PER_CACHE
    cursors = dict.fromkeys(range(len(ensembles)), start)
    while cursors := {
        model_id: i
        for model_id, i in cursors.items()
        if i < min(end, len(ensembles[model_id]))
    }:
        recent = {
            model_id: ensembles[model_id][start : i + 1]
            for model_id, i in cursors.items()
        }
        for model_id, histograms in _summed_histograms(blocks, recent).items():
            trees = ensembles[model_id]
            tree = recent[model_id][-1]
            tree.deepen(histograms)
            if not tree.to_measure:
                cursors[model_id] += 1
                if cursors[model_id] < len(trees):
                    trees[cursors[model_id]].guesses = tree.next_guesses()


def _update_cached_residuals(blocks: RDD, fitted_trees: Sequence[list[Tree]]) -> RDD:
    def update_residuals(model_blocks: list[tuple]) -> list[tuple]:
        _freeze_gc()
        return [
            tuple(_Block(*block).after(trees))
            for block, trees in zip(model_blocks, fitted_trees)
        ]

    return blocks.map(update_residuals).persist(StorageLevel.MEMORY_AND_DISK)


def _summed_histograms(
    blocks: RDD, recent: dict[int, list[Tree]]
) -> dict[int, np.ndarray]:
    def compute_histograms(model_blocks: list[tuple]) -> dict[int, np.ndarray]:
        _freeze_gc()
        return {
            model_id: _Block(*model_blocks[model_id]).histograms(trees)
            for model_id, trees in recent.items()
        }

    histograms = blocks.map(compute_histograms)
    depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_SUMS else 2
    return histograms.treeReduce(
        lambda acc, x: {model_id: acc[model_id] + x[model_id] for model_id in acc},
        depth,
    )


def _freeze_gc() -> None:
    """Exclude a Python worker's loaded objects from the garbage collection that runs after each task.

    With NumPy, pandas and Arrow loaded, that collection takes longer than one model's pass over a block.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
