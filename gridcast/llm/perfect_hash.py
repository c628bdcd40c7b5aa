"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

import numpy as np

from gridcast.llm.arrays import GOLDEN_RATIO_64, mix64


class PerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into n buckets. In descending order of size, each bucket is reseeded until all its keys map to free
    slots. Single-key buckets are displaced directly to the remaining slots.
    """

    def __init__(self, keys: np.ndarray):
        if not len(keys) or len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and none twice.")
        self._seeds = np.zeros(len(keys), np.uint64)
        self._shifts = np.zeros(len(keys), np.int64)
        bucket = self._scaled(keys * GOLDEN_RATIO_64)
        bucket_size = np.bincount(bucket)[bucket]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_size.max(), 1, -1):
            pending = np.flatnonzero(bucket_size == size)
            while len(pending):
                self._seeds[bucket[pending]] += GOLDEN_RATIO_64
                slots = self(keys[pending])
                collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
                needs_retry = np.isin(bucket[pending], bucket[pending[collisions]])
                occupied[slots[~needs_retry]] = True
                pending = pending[needs_retry]
        singletons = np.flatnonzero(bucket_size == 1)
        self._shifts[bucket[singletons]] = np.flatnonzero(~occupied) - self(
            keys[singletons]
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        bucket = self._scaled(keys * GOLDEN_RATIO_64)
        slots = self._scaled(mix64(keys + self._seeds[bucket])) + self._shifts[bucket]
        return slots.clip(0, len(self._seeds) - 1)

    def _scaled(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * len(self._seeds) >> 32
