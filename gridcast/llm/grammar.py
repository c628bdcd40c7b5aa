"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from dataclasses import dataclass

import numpy as np

from gridcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)

# A rule is stored as three integers, so it only saves space when used at least four times.
MIN_USES = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and its rules. Symbols below ``terminals`` are token ids, and symbol
    ``terminals + i`` represents the pair ``left[i], right[i]``, which expands to ``lengths[i]`` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the distinct symbols that overlap the range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        first_index = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first_index : np.searchsorted(offsets, stop)]
        distinct_symbols = np.flatnonzero(np.bincount(symbols))
        expansion_offsets = np.zeros(len(symbol_lengths), np.int64)
        expansion_offsets[distinct_symbols] = lengths_to_offsets(
            symbol_lengths[distinct_symbols]
        )[:-1]
        token_ids = self._expanded(distinct_symbols, symbol_lengths).take(
            concat_ranges(expansion_offsets[symbols], symbol_lengths[symbols])
        )
        return token_ids[start - offsets[first_index] : stop - offsets[first_index]]

    def _expanded(self, symbols: np.ndarray, symbol_lengths: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(symbol_lengths[symbols])
        token_ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < self.terminals
            terminal_indices = np.flatnonzero(is_terminal)
            nonterminal_indices = np.flatnonzero(~is_terminal)
            token_ids[positions[terminal_indices]] = symbols[terminal_indices]
            rule_ids = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            symbols = np.concatenate([self.left[rule_ids], self.right[rule_ids]])
            positions = np.concatenate(
                [positions, positions + symbol_lengths[symbols[: len(rule_ids)]]]
            )
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Build a grammar by iteratively replacing frequent pairs with new symbols.

    Re-Pair processes pairs in frequency order, but the order only matters for overlapping occurrences. Each pass
    therefore replaces every occurrence that outranks both of its neighbours. A frequent pair can never span the
    position of a rare one, so each pass only counts at positions where the previous pass found a frequent pair.
    """
    sequence = token_ids.astype(np.int64)
    num_terminals = int(sequence.max(initial=0)) + 1
    symbol_lengths = np.ones(num_terminals, np.int64)
    rules = np.zeros(0, np.int64)
    candidates = np.arange(len(sequence) - 1)
    while len(candidates) >= MIN_USES:
        candidates, ranks, ranked_pairs = _find_frequent_pairs(
            sequence, candidates, len(symbol_lengths)
        )
        selected, rule_ids, pairs = _select_replacements(
            candidates, ranks, ranked_pairs
        )
        positions = candidates[selected]
        unselected = _complement_indices(selected, len(candidates))
        sequence[positions] = len(symbol_lengths) + rule_ids
        sequence = sequence.take(_complement_indices(positions + 1, len(sequence)))
        candidates = candidates.take(unselected) - (
            unselected - np.arange(len(unselected))
        )
        rules = np.concatenate([rules, pairs])
        symbol_lengths = np.concatenate(
            [
                symbol_lengths,
                symbol_lengths[pairs >> 32] + symbol_lengths[pairs & 0xFFFFFFFF],
            ]
        )
        if len(positions) < MIN_GAIN * len(sequence):
            break
    return Grammar(
        num_terminals,
        rules >> 32,
        rules & 0xFFFFFFFF,
        symbol_lengths[num_terminals:],
        sequence,
    )


def _find_frequent_pairs(
    sequence: np.ndarray, candidates: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate positions that start a frequent pair, their pair ranks, and the pairs in rank order.

    Pairs are ranked by ascending frequency.
    """
    sorted_keys, sort_indices = _stable_sort_with_indices(
        sequence.take(candidates) * num_symbols + sequence[1:].take(candidates),
        num_symbols**2,
    )
    run_offsets = find_run_offsets(sorted_keys)
    counts = np.diff(run_offsets)
    frequent = np.flatnonzero(counts >= MIN_USES)
    frequent = frequent[_stable_sort_with_indices(counts[frequent], len(candidates))[1]]
    ranks = np.full(len(candidates), -1, np.int32)
    ranks[sort_indices[concat_ranges(run_offsets[frequent], counts[frequent])]] = (
        offsets_to_row_indices(lengths_to_offsets(counts[frequent]))
    )
    left, right = np.divmod(sorted_keys[run_offsets[frequent]], num_symbols)
    ranked_indices = np.flatnonzero(ranks >= 0)
    return (
        candidates.take(ranked_indices),
        ranks.take(ranked_indices),
        left << 32 | right,
    )


def _select_replacements(
    positions: np.ndarray, ranks: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select non-overlapping pair occurrences to replace.

    Returns their indices into ``positions``, the new rule index for each, and the pairs that define the new rules.
    """
    is_disjoint = np.diff(positions) > 1
    is_local_max = np.ones(len(positions), bool)
    is_local_max[1:] &= is_disjoint | (ranks[1:] >= ranks[:-1])
    is_local_max[:-1] &= is_disjoint | (ranks[:-1] >= ranks[1:])
    selected = np.flatnonzero(is_local_max)

    # Adjacent occurrences only tie within a run of one repeated symbol, so keep every other pair there.
    index_in_run = concat_ranges(
        0, np.diff(find_run_offsets(positions[selected] - np.arange(len(selected))))
    )
    selected = selected[index_in_run & 1 == 0]

    meets_min_uses = np.bincount(ranks[selected], minlength=len(pairs)) >= MIN_USES
    selected = selected[meets_min_uses[ranks[selected]]]
    return (
        selected,
        (np.cumsum(meets_min_uses) - 1)[ranks[selected]],
        pairs[meets_min_uses],
    )


def _stable_sort_with_indices(
    values: np.ndarray, max_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted values and their original indices.

    When both fit in 63 bits, each index is packed into its value's low bits, which is much faster than argsort.
    """
    index_bits = len(values).bit_length()
    if max_value.bit_length() + index_bits > 63:
        sort_indices = np.argsort(values, kind="stable")
        return values[sort_indices], sort_indices
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _complement_indices(indices: np.ndarray, size: int) -> np.ndarray:
    keep_mask = np.ones(size, bool)
    keep_mask[indices] = False
    return np.flatnonzero(keep_mask)


def pack(values: np.ndarray) -> bytes:
    """Bit-pack non-negative integers using the bit width of the largest value.

    The layout is the count (8 bytes) and width (1 byte), then one plane per full byte of the width, then one plane
    per remaining bit, all least significant first.
    """
    width = int(values.max(initial=0)).bit_length()
    byte_planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, width - 7, 8)
    ]
    bit_planes = [
        np.packbits(values >> shift & 1, bitorder="little")
        for shift in range(width // 8 * 8, width)
    ]
    return b"".join(
        [len(values).to_bytes(8, "little"), bytes([width]), *byte_planes, *bit_planes]
    )


def unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    width = packed[8]
    remaining = np.frombuffer(packed, np.uint8)[9:]
    values = np.zeros(count, np.int64)
    for shift in range(0, width - 7, 8):
        plane, remaining = np.split(remaining, [count])
        values |= plane.astype(np.int64) << shift
    for shift in range(width // 8 * 8, width):
        plane, remaining = np.split(remaining, [(count + 7) // 8])
        values |= (
            np.unpackbits(plane, count=count, bitorder="little").astype(np.int64)
            << shift
        )
    return values
