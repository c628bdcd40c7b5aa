"""Word tokenization, shingling and exact similarity measures for a batch of texts within a task.

Texts are lowercased and split into words on ASCII whitespace and control characters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    flatten_bytes,
    hash_spans,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    prefix_sums,
)

# A sort key packs the text or pair index into its high bits and the shingle hash into its low bits.
_HASH_BITS = np.uint64(48)
MAX_BATCH = 1 << 16
_CELLS_PER_SHINGLE = 12
_FLOAT32_TOLERANCE = 1e-3

_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def find_word_boundaries(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in an array of bytes or code points."""
    boundaries = np.flatnonzero(
        np.diff(characters > ord(" "), prepend=False, append=False)
    )
    return boundaries[0::2], boundaries[1::2]


class Words:
    """The words in a batch of texts, with rolling-hash prefix sums for hashing any run of words in constant time."""

    def __init__(self, texts: pa.Array):
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
        )
        starts, ends = find_word_boundaries(data)
        self.bounds = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self._sums = prefix_sums(
            hash_spans(data, starts, ends - starts)
            * np.full(len(starts), GOLDEN_RATIO_64).cumprod()
        )
        self._unshift = np.full(len(starts), _GOLDEN_RATIO_MOD_INVERSE).cumprod()

    def hash_runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each run that depends on its words and their order, but not on its position."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


class Shingles:
    """Each text's distinct shingles of ``shingle_words`` words, as sorted 48-bit ``hashes`` with their ``counts``.

    A shorter text yields a single shingle, and a text without words yields none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts)
        self.n_words = words.counts
        self.totals = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        run_lengths = np.repeat(np.minimum(words.counts, shingle_words), self.totals)
        hashes = words.hash_runs(
            concat_ranges(words.bounds[:-1], self.totals), run_lengths
        )
        keys = np.sort(
            _tag_with_row_index(hashes >> (np.uint64(64) - _HASH_BITS), self.totals)
        )
        key_offsets = find_run_offsets(keys)
        self.hashes = keys[key_offsets[:-1]] & (
            (np.uint64(1) << _HASH_BITS) - np.uint64(1)
        )
        self.counts = np.diff(key_offsets)
        self.bounds = np.searchsorted(key_offsets, lengths_to_offsets(self.totals))
        self.sizes = np.diff(self.bounds)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the Jaccard similarity of the shingle sets for each pair of texts."""
        intersection_sizes = np.bincount(
            self._common(left, right)[0], minlength=len(left)
        )
        return intersection_sizes / np.maximum(
            self.sizes[left] + self.sizes[right] - intersection_sizes, 1
        )

    def probability_jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the probability Jaccard similarity for each pair of texts.

        For shingle counts x and y, this is the sum over shared shingles i of 1 / Σj max(xj/xi, yj/yi). The maximum
        is xj/xi exactly when xj/yj >= xi/yi, so sorting by that ratio reduces the inner sum to two cumulative sums.
        """
        pair_idx, x, y = self._common(left, right)
        order = np.argsort(pair_idx + x / (x + y), kind="stable")
        x, y = x[order], y[order]
        offsets = lengths_to_offsets(np.bincount(pair_idx, minlength=len(left)))
        x_cumsum = prefix_sums(x)
        y_cumsum = prefix_sums(y)
        x_suffix_sum = (self.totals[left] + x_cumsum[offsets[:-1]])[
            pair_idx
        ] - x_cumsum[:-1]
        y_prefix_sum = (self.totals[right] - y_cumsum[offsets[1:]])[
            pair_idx
        ] + y_cumsum[:-1]
        return np.bincount(
            pair_idx, 1 / (x_suffix_sum / x + y_prefix_sum / y), minlength=len(left)
        )

    def upper_bounds(
        self, rows: np.ndarray, columns: np.ndarray, weighted: bool
    ) -> np.ndarray:
        """Compute an upper bound on Jaccard (probability Jaccard if ``weighted``) for every row and column text pair.

        If the shared shingles make up fractions a and b of the two texts, the bound is ``ab / (a + b - ab)``. Shingles
        are hashed into buckets and two matrix products give those fractions; hash collisions can only increase them.
        """
        text_idx = np.concatenate([rows, columns])
        sizes = self.sizes[text_idx]
        shingle_idx = concat_ranges(self.bounds[text_idx], self.sizes[text_idx])
        n_buckets = _CELLS_PER_SHINGLE * int(sizes.mean()) + 1
        flat_idx = (
            offsets_to_row_indices(lengths_to_offsets(sizes)) * n_buckets
            + self.hashes[shingle_idx].view(np.int64) % n_buckets
        )
        weights = np.zeros(len(text_idx) * n_buckets, np.float32)
        np.add.at(
            weights,
            flat_idx,
            self.counts[shingle_idx].astype(np.float32) if weighted else np.float32(1),
        )
        left, right = np.split(weights.reshape(-1, n_buckets), [len(rows)])
        a = left @ np.sign(right).T / np.maximum(left.sum(axis=1), 1)[:, None]
        b = np.sign(left) @ right.T / np.maximum(right.sum(axis=1), 1)
        return (
            a * b / np.maximum(a + b - a * b, _FLOAT32_TOLERANCE) + _FLOAT32_TOLERANCE
        )

    def _common(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair index and the left and right counts for every shingle shared by a pair of texts."""
        left_idx = concat_ranges(self.bounds[left], self.sizes[left])
        right_idx = concat_ranges(self.bounds[right], self.sizes[right])
        left_keys = _tag_with_row_index(self.hashes[left_idx], self.sizes[left])
        right_keys = np.append(
            _tag_with_row_index(self.hashes[right_idx], self.sizes[right]),
            ~np.uint64(0),
        )
        positions = np.searchsorted(right_keys, left_keys)
        matched = np.flatnonzero(right_keys[positions] == left_keys)
        pair_idx = (left_keys[matched] >> _HASH_BITS).view(np.int64)
        return (
            pair_idx,
            self.counts[left_idx[matched]],
            self.counts[right_idx[positions[matched]]],
        )


def _tag_with_row_index(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if len(lengths) >= MAX_BATCH:
        raise ValueError(f"A batch must have fewer than {MAX_BATCH} texts or pairs.")
    return (
        offsets_to_row_indices(lengths_to_offsets(lengths)).view(np.uint64)
        << _HASH_BITS
        | hashes
    )
