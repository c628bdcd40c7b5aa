"""A tokenization cache that avoids re-encoding pieces of text, since most words in a corpus are repeats."""

from collections.abc import Callable
from itertools import count, repeat

import numpy as np
import pyarrow as pa

from gridcast.llm.arrays import lengths_to_offsets, concat_ranges

Encoded = tuple[np.ndarray, np.ndarray]


class PieceCache:
    """Caches token ids for roughly ``capacity`` pieces. The whole cache is cleared when it is full.

    ``encode`` takes a list of pieces and returns their token ids and offsets.
    """

    _IDS_PER_PIECE = 8

    def __init__(self, encode: Callable[[list[str]], Encoded], capacity: int = 600_000):
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def encode(self, pieces: pa.Array, text_offsets: np.ndarray) -> Encoded:
        """Return the token ids and per-text offsets for texts already split into ``pieces``."""
        if (
            len(self._rows) > self._capacity
            or len(self._ids) > self._capacity * self._IDS_PER_PIECE
        ):
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        cache_idx = np.fromiter(
            map(self._rows.get, unique_pieces, repeat(-1)), np.int64, len(unique_pieces)
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        if len(cache_misses):
            cache_idx[cache_misses] = len(self._rows) + np.arange(len(cache_misses))
            self._learn(unique_pieces[cache_misses].tolist())
        codes = dict_encoded.indices.to_numpy()
        starts = self._bounds[cache_idx]
        lengths = (self._bounds[cache_idx + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _learn(self, pieces: list[str]) -> None:
        token_ids, offsets = self._encode(pieces)
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, token_ids.astype(np.int32)])
        self._rows.update(zip(pieces, count(len(self._rows))))

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)
