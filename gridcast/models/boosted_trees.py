"""A regression tree that grows from histograms summed over the cluster, and such trees as an MLlib model."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from gridcast.filesystem import Location
from gridcast.models.binning import Binning
from gridcast.scratch import new_scratch_path, scope
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

# The number of a row's node is kept in one byte.
MAX_DEPTH = 7

_ROOT = 1
# Numbers that are relatively this close differ only by rounding.
_EPSILON = 1e-10
# Each further guess at a root's split doubles the histograms of a tree's first pass.
_GUESSES = 3
_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass
class Tree:
    """Learns ``scale`` times the residuals, and counts with ``weight``. Node ``n`` has children ``2n`` and ``2n + 1``.

    By node, ``splits`` holds the feature, the last bin on the left and the gain, and ``sums`` the number of rows and
    the total of what they learn. The next level needs the histograms of the nodes ``to_measure``.

    ``guesses`` are splits that the root is likely to take. Its rows are summed apart for each side of each guess, so
    if one is right, the first pass serves two levels. They never decide a split.
    """

    binning: Binning
    depth: int
    min_rows: int
    scale: float
    weight: float
    splits: dict[int, tuple[int, int, float]] = field(default_factory=dict)
    sums: dict[int, list[float]] = field(default_factory=dict)
    to_measure: list[int] = field(default_factory=lambda: [_ROOT])
    guesses: Sequence[tuple[int, int]] = ()
    _parents: dict[int, np.ndarray] = field(default_factory=dict)
    _remainder: np.ndarray | None = None

    def __getstate__(self) -> dict:
        """Tasks have no use for the histograms of earlier passes."""
        return vars(self) | {"_parents": {}, "_remainder": None}

    def histograms(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        drawn: np.ndarray,
        earlier: Sequence["Tree"] = (),
    ) -> np.ndarray:
        """For each node to measure, the count and the total by feature and bin, of each row as often as drawn.

        The ``earlier`` trees are not yet part of the residuals. They are applied to the measured rows alone.
        """
        places = np.full(2 << self.depth, -1, np.int8)
        places[self.to_measure] = range(len(self.to_measure))
        place = places.take(self._nodes_of(bins) * (drawn > 0))
        if len(rows := np.flatnonzero(place >= 0)) < len(residuals):
            bins, residuals, place, drawn = (
                values.take(rows, axis=-1) for values in (bins, residuals, place, drawn)
            )
        for tree in earlier:
            residuals = residuals - tree.contributions(bins)
        for feature, last_bin in self.guesses:
            place = 2 * place + self.binning.above(bins, feature, last_bin)
        groups = len(self.to_measure) << len(self.guesses)
        repeats = drawn if drawn.max(initial=0) > 1 else None
        return self.binning.histograms(
            bins, residuals * self.scale, place, groups, repeats
        )

    def deepen(self, histograms: np.ndarray) -> None:
        """Split the measured nodes and their siblings, and the root's children too if its split was guessed."""
        guesses, self.guesses = self.guesses, ()
        self._split_level(
            histograms.sum(axis=0, keepdims=True) if guesses else histograms
        )
        if self.to_measure and (split := self.splits[_ROOT][:2]) in guesses:
            by_side = histograms.reshape(
                2 ** guesses.index(split), 2, -1, *histograms.shape[1:]
            ).sum(axis=(0, 2))
            self._split_level(by_side[[node % 2 for node in self.to_measure]])

    def next_guesses(self) -> list[tuple[int, int]]:
        """The best splits of what this tree leaves to learn, as far as its own histograms tell."""
        gains = self._gains(self._remainder.cumsum(axis=2))
        best = np.argsort(-gains, axis=None, kind="stable")[:_GUESSES].tolist()
        return [
            divmod(split, gains.shape[1]) for split in best if gains.flat[split] > 0
        ]

    def contributions(self, bins: np.ndarray) -> np.ndarray:
        """What this tree adds to each row's prediction."""
        values = np.zeros(2 << self.depth)
        values[list(self.sums)] = [self.weight * self._mean(node) for node in self.sums]
        return values.take(self._nodes_of(bins))

    def records(self) -> Iterator[tuple]:
        """The nodes as MLlib saves them. Their variance is not known; predictions and importances do not need it."""
        ids = {node: index for index, node in enumerate(sorted(self.sums))}
        unknown = float("nan")
        for node, index in ids.items():
            count, total = self.sums[node]
            fork = (-1.0, -1, -1, (-1, [], -1))
            if node in self.splits:
                feature, last_bin, gain = self.splits[node]
                threshold = self.binning.thresholds[feature][last_bin]
                fork = (
                    gain,
                    ids[2 * node],
                    ids[2 * node + 1],
                    (feature, [threshold], -1),
                )
            yield index, self._mean(node), unknown, [count, total, unknown], int(
                count
            ), *fork

    def _split_level(self, histograms: np.ndarray) -> None:
        level = dict(zip(self.to_measure, histograms))
        level |= {
            node ^ 1: self._parents[node // 2] - sums
            for node, sums in level.items()
            if node != _ROOT
        }
        self.to_measure, self._parents = [], {}
        for node in sorted(level):
            self._split(node, level[node])
            self._deduct(node, level[node])
            if node in self.splits and node.bit_length() < self.depth:
                self._parents[node] = level[node]
                self.to_measure.append(
                    min(2 * node, 2 * node + 1, key=lambda child: self.sums[child][0])
                )

    def _split(self, node: int, histogram: np.ndarray) -> None:
        """Split where the variance drops most, if it can drop."""
        left = histogram.cumsum(axis=2)
        self.sums.setdefault(node, left[:, 0, -1].tolist())
        if (gains := self._gains(left)).max() >= 0:
            feature, last_bin = np.argwhere(gains >= gains.max() * (1 - _EPSILON))[
                0
            ].tolist()
            self.splits[node] = feature, last_bin, float(gains[feature, last_bin])
            for child, side in enumerate(
                (left, left[:, :, -1:] - left), start=2 * node
            ):
                self.sums[child] = side[:, feature, last_bin].tolist()

    def _gains(self, left: np.ndarray) -> np.ndarray:
        """From the sums up to each bin, the drop in variance of a split after it; -1 if it is of no use."""
        right, (count, total) = left[:, :, -1:] - left, left[:, 0, -1]
        count = max(count, 1)
        gap = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
        useful = (np.minimum(left[0], right[0]) >= self.min_rows) & (
            abs(gap) > _EPSILON * abs(total / count)
        )
        return np.where(useful, left[0] * right[0] * (gap / count) ** 2, -1)

    def _deduct(self, node: int, histogram: np.ndarray) -> None:
        """Take what a node predicts beyond its parent off the histogram of all rows.

        The deepest leaves are never measured, so their share is known only along the feature that parts them.
        """
        if node == _ROOT:
            self._remainder, step = histogram.copy(), self._mean(node)
        else:
            step = self._mean(node) - self._mean(node // 2)
        steps = np.full(histogram[0].shape, step)
        if node in self.splits and node.bit_length() == self.depth:
            feature, last_bin, _ = self.splits[node]
            for leaf, side in enumerate(
                np.split(steps[feature], [last_bin + 1]), start=2 * node
            ):
                side += self._mean(leaf) - self._mean(node)
        self._remainder[1] -= self.scale * self.weight * steps * histogram[0]

    def _mean(self, node: int) -> float:
        count, total = self.sums[node]
        return total / count if count else 0.0

    def _nodes_of(self, bins: np.ndarray) -> np.ndarray:
        at = np.full(bins.shape[1], _ROOT, np.uint8)
        for node, (feature, last_bin, _) in self.splits.items():
            at += (at == node).view(np.uint8) * (
                self.binning.above(bins, feature, last_bin).view(np.uint8) + node
            )
        return at


def has_supported_tree_params(ensemble: Estimator) -> bool:
    """Whether a tree ensemble's settings are those of a :class:`Tree`: shallow, unweighted and with every feature."""
    return (
        ensemble.getFeatureSubsetStrategy() == "all"
        and (ensemble.getFeaturesCol(), ensemble.getLabelCol())
        == ("features", "target")
        and 0 < ensemble.getMaxDepth() <= MAX_DEPTH
        and not (
            ensemble.getMinInfoGain()
            or ensemble.getMinWeightFractionPerNode()
            or ensemble.isSet("weightCol")
        )
    )


def to_mllib_model(
    spark: SparkSession,
    ensemble: Estimator,
    model_class: type[Model],
    trees: Sequence[Tree],
) -> Model:
    """A model that scores and saves like any other. Python can hand nodes to MLlib only in their saved form."""

    def metadata(kind: str, uid: str, params: dict, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **identity,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **sizes,
            }
        )

    params = {param.name: value for param, value in ensemble.extractParamMap().items()}
    sizes = {"numFeatures": len(trees[0].binning.thresholds), "numTrees": len(trees)}
    nodes = [
        (index, node) for index, tree in enumerate(trees) for node in tree.records()
    ]
    members = [
        (
            index,
            metadata("DecisionTreeRegressionModel", f"{ensemble.uid}_{index}", {}),
            tree.weight,
        )
        for index, tree in enumerate(trees)
    ]
    tables = {
        "data": (nodes, _NODE_SCHEMA),
        "treesMetadata": (members, "treeID int, metadata string, weights double"),
    }
    with scope(spark):
        folder = new_scratch_path(spark, "trees")
        for name, (records, schema) in tables.items():
            spark.createDataFrame(
                spark.sparkContext.parallelize(records, 1), schema
            ).write.parquet(f"{folder}/{name}")
        description = metadata(model_class.__name__, ensemble.uid, params, **sizes)
        Location(spark, f"{folder}/metadata/part-00000").write(description.encode())
        return model_class.load(folder)
