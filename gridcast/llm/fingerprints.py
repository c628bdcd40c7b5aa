"""Compact fingerprints for estimating text similarity, using only built-in Spark functions.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017),
keeping only a few low bits per bin (b-bit MinHash; Li and König, 2010).
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import let

_WORD_BITS = 32
_WORD_DIGITS = 8
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits. Comparisons require identical settings.

    Texts are lowercased and split on whitespace into shingles of ``shingle_words`` consecutive words. A shorter
    text forms a single shingle, so null, empty and blank texts have the same fingerprint.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                f"bins must be a power of two from {_WORD_BITS}, and bits one up to 16."
            )

    def with_fingerprint(
        self,
        documents: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add a fingerprint of each document's full text, without a shuffle.

        Rows are processed independently, so duplicates are preserved and empty input produces empty output. An
        existing ``output_col`` is overwritten, and all other columns pass through.
        """
        return documents.withColumn(output_col, self.fingerprint(F.col(text_col)))

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as a lowercase hex string. The result is never null."""
        normalized = F.btrim(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(string.whitespace)
        )
        word_hashes = F.transform(
            F.split(normalized, r"\s+"), lambda word: F.xxhash64(word)
        )
        min_hashes = let(
            F.sort_array(let(word_hashes, self._shingle_hashes)),
            self._least_of_each_bin,
        )
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either input is null.

        Corrects for chance collisions: bins of unrelated texts match with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def decode_word(fingerprint: Column, index: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10
            ).cast("long")

        def count_mismatched_bins(xor_word: Column) -> Column:
            any_bit_set = xor_word
            for shift in range(1, self.bits):
                any_bit_set = any_bit_set.bitwiseOR(F.shiftright(xor_word, shift))
            return F.bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        mismatch_count = F.aggregate(
            self._word_indexes(),
            F.lit(0),
            lambda acc, index: acc
            + let(
                decode_word(left, index).bitwiseXOR(decode_word(right, index)),
                count_mismatched_bins,
            ),
        )
        similarity = 1 - mismatch_count / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(similarity, F.lit(0.0))
        )

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        num_shingles = F.greatest(
            F.size(word_hashes) - (self.shingle_words - 1), F.lit(1)
        )
        shifted = [
            F.slice(word_hashes, offset + 1, num_shingles)
            for offset in range(self.shingle_words)
        ]
        return F.transform(F.arrays_zip(*shifted), lambda shingle: F.xxhash64(shingle))

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin index from a hash's leading bits, offset so that sorting by hash also sorts by bin."""
        return (
            F.shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            changed_bits = hash_value.bitwiseXOR(F.get(sorted_hashes, index - 1))
            return ~F.shiftright(changed_bits, 65 - self.bins.bit_length()).eqNullSafe(
                0
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Fill empty bins and return the low bits of every bin.

        An empty bin copies the first non-empty bin in its own pseudorandom probe sequence. After a few direct
        probes, the sequence is ordered by ``hash(bin, probed bin)``. The first hit is then a minimum over the
        non-empty bins, which avoids an unbounded loop. Each bin rehashes its value so that chance collisions are
        independent across copies of the same value.
        """
        bin_ids = F.sequence(F.lit(0), F.lit(self.bins - 1))

        def compute_low_bits(
            bin_id: Column, bin_hashes: Column, filled_bins: Column
        ) -> Column:
            probe_keys = F.transform(
                filled_bins,
                lambda candidate: F.xxhash64(bin_id, candidate).bitwiseAND(-self.bins)
                + candidate,
            )
            direct_probes = [
                self._bin(F.xxhash64(bin_id, F.lit(~attempt)))
                for attempt in range(_DIRECT_PROBES)
            ]
            probe_order = [
                bin_id,
                *direct_probes,
                F.array_min(probe_keys).bitwiseAND(self.bins - 1),
            ]
            return F.xxhash64(
                bin_id, F.coalesce(*(bin_hashes[probe] for probe in probe_order))
            ).bitwiseAND((1 << self.bits) - 1)

        def fill_bins(hash_by_bin: Column) -> Column:
            sparse_hashes = F.transform(bin_ids, lambda bin_id: hash_by_bin[bin_id])
            filled_bins = F.map_keys(hash_by_bin)
            return let(
                sparse_hashes,
                lambda bin_hashes: F.transform(
                    bin_ids,
                    lambda bin_id: compute_low_bits(bin_id, bin_hashes, filled_bins),
                ),
            )

        return let(
            F.map_from_arrays(
                F.transform(min_hashes, lambda hash_value: self._bin(hash_value)),
                min_hashes,
            ),
            fill_bins,
        )

    def _packed(self, bin_values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(index: Column) -> Column:
            word_values = F.slice(bin_values, index * bins_per_word + 1, bins_per_word)
            word = F.aggregate(
                word_values,
                F.lit(0).cast("long"),
                lambda acc, value: F.shiftleft(acc, self.bits) + value,
            )
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._word_indexes(), encode_word), ""))

    def _word_indexes(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))
