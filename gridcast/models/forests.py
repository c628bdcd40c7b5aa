"""A regression forest grown from additive histograms, so the result is independent of how the rows are partitioned.

A row's bootstrap weight in each tree is a Poisson sample derived from a hash of the row's ``draw``, and splits are
chosen from the weighted histograms. With integer targets such as ranks, every sum is exact.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

BINS = 32
_POISSON_STEPS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2.0**64
)


@dataclass(frozen=True)
class Forest:
    """A forest of complete binary trees of equal depth.

    Within each level, nodes are numbered consecutively across all trees, and node ``n`` has children ``2n`` and
    ``2n + 1``. ``splits`` stores ``feature * BINS + last left-hand bin`` in level order.
    """

    edges: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def seeded(cls, sample: np.ndarray, trees: int) -> "Forest":
        """Create a forest of root-only trees, with bin edges at the quantiles of a feature sample."""
        return cls(
            np.quantile(sample, np.arange(1, BINS) / BINS, axis=0).T,
            np.zeros(0, int),
            np.zeros(trees),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @property
    def trees(self) -> int:
        return len(self.leaves) - len(self.splits)

    @property
    def histogram_shape(self) -> tuple[int, int, int]:
        return len(self.leaves), len(self.edges), BINS

    def histograms(
        self, features: np.ndarray, target: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights and the weighted targets by leaf, feature and bin."""
        bins = self._bins(features)
        offsets = self._leaves_of(bins) * BINS
        stats = (weights.ravel(), (weights * target).ravel())
        sums = np.zeros((2, *self.histogram_shape))
        for feature, row_bins in enumerate(bins):
            indices = (offsets + row_bins).ravel()
            for histogram, stat in zip(sums, stats):
                histogram[:, feature] = np.bincount(
                    indices, stat, len(self.leaves) * BINS
                ).reshape(-1, BINS)
        return sums

    def deepened(self, histograms: np.ndarray) -> "Forest":
        """Return a forest one level deeper, with each leaf split to minimize squared error.

        If no split reduces a leaf's error, all its rows go to the left child.
        """
        count, total = histograms.cumsum(axis=3).reshape(2, len(self.leaves), -1)
        parent_count = count[:, -1:]
        parent_total = total[:, -1:]
        gain = (total * parent_count - count * parent_total) ** 2 / np.maximum(
            count * (parent_count - count), 1
        )
        splits = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), BINS - 1)
        left_count, left_total = (
            np.take_along_axis(sums, splits[:, None], 1) for sums in (count, total)
        )
        counts = np.hstack([left_count, parent_count - left_count])
        means = np.hstack([left_total, parent_total - left_total]) / np.where(
            counts, counts, np.nan
        )
        return Forest(self.edges, np.concatenate([self.splits, splits]), means.ravel())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Average the tree predictions, ignoring trees whose bootstrap sample was empty."""
        predictions = self.leaves[self._leaves_of(self._bins(features))]
        # A cumulative sum fixes the summation order regardless of row count, so rounding cannot break ties.
        return np.nancumsum(predictions, axis=0)[-1] / np.maximum(
            np.isfinite(predictions).sum(axis=0), 1
        )

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def _leaves_of(self, bins: np.ndarray) -> np.ndarray:
        row_ids = np.arange(bins.shape[1])
        node = np.repeat(np.arange(self.trees)[:, None], len(row_ids), axis=1)
        width = self.trees
        while width < len(self.leaves):
            feature, split_bin = np.divmod(self.splits[width - self.trees + node], BINS)
            node = 2 * node + (bins[feature, row_ids] > split_bin)
            width = 2 * width
        return node


def bootstrap_weights(row_seeds: np.ndarray, trees: int) -> np.ndarray:
    """Return a deterministic Poisson bootstrap weight for each tree and row."""
    hashes = pd.util.hash_array((np.arange(trees)[:, None] + row_seeds).ravel())
    return np.searchsorted(_POISSON_STEPS, hashes).reshape(trees, -1).astype(float)
