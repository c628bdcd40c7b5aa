"""Working on a batch of variable-length rows at once, inside a task.

Such rows are held as one flat array plus *bounds*: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# What a row costs besides its bytes, so that a slice of very short texts is bounded too.
ROW_BYTES = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_bits(count: int, seed: int = 0) -> np.ndarray:
    """Pseudo-random 64-bit values that are the same on every machine and in every NumPy version."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        + mix64(np.array([seed], np.uint64))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... values. Unsigned sums wrap around."""
    totals = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=totals[1:])
    return totals


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(prefix_sums(values)[bounds])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which no key changes."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger row has a slice to itself."""
    totals, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binaries. Null counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The bounds of the rows within ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunks = (lengths + 7) >> 3
    offset = concat_ranges(0, chunks) << 3
    filled = np.minimum(np.repeat(lengths, chunks) - offset, 8)
    values = eight_bytes_at[np.repeat(starts, chunks) + offset] << (
        64 - 8 * filled
    ).view(np.uint64)
    return row_sums(
        mix64(values ^ (offset + filled).view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunks),
    )
