"""Conversion of pre-tokens to byte-level BPE token ids.

Fast path: a pre-token that is already in the vocabulary is resolved with a single minimal perfect hash lookup.
Slow path: any other pre-token is stored as a linked list of bytes, and a heap selects the lowest-ranked adjacent pair
to merge (leftmost on ties) until no merges remain.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.arrays import slice_by_size, flatten_bytes, hash_spans, concat_ranges
from gridcast.llm.perfect_hash import PerfectHash

_NO_ID = -1
_NO_MERGE = 1 << 32

# Short pre-tokens are padded to these widths and merged in vectorized batches sized to fit the CPU cache.
_ROW_WIDTHS = np.array([4, 8, 16, 32, 64])
_MAX_CELLS_PER_BATCH = 1 << 16


class BPEMerger:
    """Encodes pre-tokens using ``ranks``, which must contain a token for every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        tokens = pa.array(list(ranks), pa.large_binary())
        self._token_slot = PerfectHash(_hash_tokens(tokens))
        slot_order = np.argsort(self._token_slot(_hash_tokens(tokens)))
        self._tokens = tokens.take(slot_order)
        self._token_ids = np.array(list(ranks.values()))[slot_order]

        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merge_ranks = np.array(
            [(_NO_ID, _NO_ID, _NO_MERGE), *merge_rules]
        ).T
        pairs = _pair_keys(left, right)
        self._pair_slot = PerfectHash(pairs)
        slot_order = np.argsort(self._pair_slot(pairs))
        self._pairs = pairs[slot_order]
        self._pair_ranks = merge_ranks[slot_order]

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty binary pre-tokens and return the flat token ids and their row offsets."""
        data, offsets = flatten_bytes(pretokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        id_at_byte = np.full(len(data), _NO_ID)

        slots = self._token_slot(hash_spans(data, starts, lengths))
        in_vocab = pc.equal(self._tokens.take(slots), pretokens).to_numpy(
            zero_copy_only=False
        )
        id_at_byte[starts[in_vocab]] = self._token_ids[slots[in_vocab]]

        size_class = np.where(
            in_vocab, -1, np.searchsorted(_ROW_WIDTHS, lengths, "right")
        )
        for class_idx, width in enumerate(_ROW_WIDTHS):
            rows = np.flatnonzero(size_class == class_idx)
            for chunk in slice_by_size(np.full(len(rows), width), _MAX_CELLS_PER_BATCH):
                positions = concat_ranges(starts[rows[chunk]], lengths[rows[chunk]])
                id_at_byte[positions] = self._merge_side_by_side(
                    data[positions], lengths[rows[chunk]], int(width)
                )
        for long_row in np.flatnonzero(size_class == len(_ROW_WIDTHS)):
            positions = slice(offsets[long_row], offsets[long_row + 1])
            id_at_byte[positions] = self._merge_one(data[positions].tobytes())

        token_starts = np.flatnonzero(id_at_byte != _NO_ID)
        return id_at_byte[token_starts], np.searchsorted(token_starts, offsets)

    def _merge_one(self, pretoken: bytes) -> list[int]:
        """Return the id of the token starting at each byte, or ``_NO_ID``. Runs in O(n log n) for any length."""
        size = len(pretoken)
        ids = self._byte_ids[list(pretoken)].tolist()
        next_idx = list(range(1, size + 2))
        prev_idx = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := next_idx[next_idx[start]]) <= size:
                if (rank := self._ranks.get(pretoken[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if ids[start] != _NO_ID and next_idx[next_idx[start]] == end:
                ids[start], ids[next_idx[start]] = rank, _NO_ID
                next_idx[start], prev_idx[end] = end, start
                push_candidate(start)
                push_candidate(prev_idx[start])
        return ids

    def _merge_side_by_side(
        self, data: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Run a vectorized :meth:`_merge_one`, applying one merge per pre-token in each iteration.

        Each linked list ends with a sentinel cell holding ``_NO_ID``.
        """
        heads = np.arange(len(lengths)) * width
        cells = concat_ranges(heads, lengths)
        sentinels = heads + lengths
        ids = np.full(len(lengths) * width, _NO_ID)
        ids[cells] = self._byte_ids[data]
        next_idx = np.arange(len(ids)) + 1
        prev_idx = np.arange(len(ids)) - 1
        prev_idx[heads] = sentinels

        ranks = np.full(len(ids), _NO_MERGE)
        ranks[cells] = self._pair_rank(ids[cells], ids[cells + 1])
        heaps = _TournamentHeaps(ranks, width)
        while True:
            rank, cell = heaps.tops()
            if not len(cell):
                return ids[cells]
            prev_cell = prev_idx[cell]
            removed_cell = next_idx[cell]
            next_cell = next_idx[removed_cell]
            ids[cell], ids[removed_cell] = rank, _NO_ID
            next_idx[cell], prev_idx[next_cell] = next_cell, cell
            heaps.update(removed_cell, _NO_MERGE)
            heaps.update(cell, self._pair_rank(rank, ids[next_cell]))
            heaps.update(prev_cell, self._pair_rank(ids[prev_cell], rank))

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pair_keys(left, right)
        slots = self._pair_slot(pairs)
        return np.where(self._pairs[slots] == pairs, self._pair_ranks[slots], _NO_MERGE)


class _TournamentHeaps:
    """One min-heap of (rank, cell) per row of ``width`` cells.

    Each heap is a tournament tree with the cells as leaves, so any cell can be updated.
    """

    _CELL_BITS = 24

    def __init__(self, ranks: np.ndarray, width: int):
        self._levels = [ranks << self._CELL_BITS | np.arange(len(ranks))]
        while len(self._levels[-1]) * width > len(ranks):
            self._levels.append(
                np.minimum(self._levels[-1][0::2], self._levels[-1][1::2])
            )

    def tops(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its cell for each heap with a pending merge."""
        roots = self._levels[-1]
        roots = roots[roots < _NO_MERGE << self._CELL_BITS]
        return roots >> self._CELL_BITS, roots & ((1 << self._CELL_BITS) - 1)

    def update(self, cells: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update the ranks of ``cells``, which must contain at most one cell per heap."""
        node = cells
        min_entry = ranks << self._CELL_BITS | cells
        for level in self._levels[:-1]:
            level[node] = min_entry
            node, min_entry = node >> 1, np.minimum(min_entry, level[node ^ 1])
        self._levels[-1][node] = min_entry


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(tokens)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32 | right).view(np.uint64)
