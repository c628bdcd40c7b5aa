"""Candidate split thresholds for each feature, and bit-packed binning of feature values."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

_SAMPLE_ROWS = 10_000
# Pack features into a shared word of at most this many bits, so a per-word histogram still fits in the CPU cache.
_WORD_BITS = 11


class Binning(NamedTuple):
    """Per-feature bin ``thresholds`` and the bit ``fields`` (word, shift, bit width) that store each bin index.

    A row's bin indices are packed into a few words, so one bincount per word yields histograms for several features.
    """

    thresholds: Sequence[Sequence[float]]
    fields: Sequence[tuple[int, int, int]]
    word_bits: Sequence[int]

    @classmethod
    def of(cls, thresholds: Sequence[Sequence[float]]) -> "Binning":
        fields, word_bits = {}, []
        for feature, splits in sorted(
            enumerate(thresholds), key=lambda entry: -len(entry[1])
        ):
            bits = len(splits).bit_length()
            word = next(
                (
                    word
                    for word, used in enumerate(word_bits)
                    if used + bits <= _WORD_BITS
                ),
                len(word_bits),
            )
            if word == len(word_bits):
                word_bits.append(0)
            fields[feature] = word, word_bits[word], bits
            word_bits[word] += bits
        return cls(
            thresholds, [fields[feature] for feature in sorted(fields)], word_bits
        )

    def pack(self, features: np.ndarray) -> np.ndarray:
        """Bin a (feature, row) array of values and pack the bin indices into a (word, row) array."""
        words = np.zeros(
            (len(self.word_bits), features.shape[1]),
            np.min_scalar_type(1 << max(self.word_bits)),
        )
        for splits, (word, shift, _), values in zip(
            self.thresholds, self.fields, features
        ):
            words[word] |= np.searchsorted(splits, values).astype(words.dtype) << shift
        return words

    def above(self, words: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
        """Return a mask of the rows whose bin index for ``feature`` is greater than ``split_bin``."""
        word, shift, bits = self.fields[feature]
        return (words[word] & ((2**bits - 1) << shift)) > (split_bin << shift)

    def histograms(
        self,
        words: np.ndarray,
        targets: np.ndarray,
        group_ids: np.ndarray,
        num_groups: int,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute each group's row count and target sum by feature and bin.

        Each row has weight 1 unless ``weights`` is given.
        """
        size = 1 << max(self.word_bits)
        stats = (
            (None, targets)
            if weights is None
            else (weights.astype(float), weights * targets)
        )
        offsets = group_ids.astype(np.intp) * size
        indices = np.empty(len(group_ids), np.intp)
        word_histograms = []
        for values in words:
            np.add(offsets, values, out=indices)
            word_histograms.append(
                np.array(
                    [np.bincount(indices, stat, num_groups * size) for stat in stats],
                    float,
                )
            )
        sums = np.zeros(
            (
                num_groups,
                2,
                len(self.fields),
                max(2**bits for _, _, bits in self.fields),
            )
        )
        for feature, (word, shift, bits) in enumerate(self.fields):
            by_field = word_histograms[word].reshape(
                2, num_groups, -1, 2**bits, 2**shift
            )
            sums[:, :, feature, : 2**bits] = np.einsum("kghbl->gkb", by_field)
        return sums


def fit_binning(vectors: DataFrame, size: int, bins: int, seed: int) -> Binning:
    """Fit the approximate quantile bins an MLlib tree would use with this seed, from a sample of about 10,000 rows."""
    bins = min(bins, size)
    fraction = min(max(bins**2, _SAMPLE_ROWS) / size, 1.0)
    sample = (
        _sample_like_mllib(vectors, fraction, seed)
        .select(vector_to_array("features"))
        .collect()
    )
    return Binning.of(
        [
            _find_quantile_splits(values, fraction * size, bins)
            for values in np.array([row[0] for row in sample]).T
        ]
    )


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. ``DataFrame.sample`` would pick other rows and change the model."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _find_quantile_splits(
    sample: np.ndarray, expected_size: float, bins: int
) -> list[float]:
    """Return quantile split thresholds, chosen from the midpoints between adjacent distinct values.

    The zero count is inferred as ``expected_size`` minus the number of non-zero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    cumulative_counts = counts.cumsum().tolist()
    if len(values) <= bins:
        return midpoints
    splits, target_count = [], (stride := expected_size / bins)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            splits.append(midpoint)
            target_count += stride
    return splits
