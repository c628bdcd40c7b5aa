"""Cached word-by-word encoding for ``tokenizers`` files that discard whitespace and never use context across it.

Most words in a corpus are cache hits and are looked up without creating Python objects. On a miss, the library spends
more time tracking offsets through its normaliser and pre-tokenizer than applying merges, so words that need no
Unicode normalisation are preprocessed in bulk and passed directly to the tokenizer's model.
"""

import codecs
import json
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from gridcast.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)
from gridcast.llm.piece_cache import Encoded

_KEY_BYTES = 15
# Masks that select a word's bytes in the low and high halves of its cache key, indexed by word length.
_LOW_MASKS = np.array(
    [256 ** min(size, 8) - 1 for size in range(_KEY_BYTES + 2)], np.uint64
)
_HIGH_MASKS = np.array(
    [256 ** min(max(size - 8, 0), 7) - 1 for size in range(_KEY_BYTES + 2)], np.uint64
)
_IDS_PER_SLOT = 3
_WORDS_PER_CALL = 32

# Contractions, runs of letters, single digits and runs of other symbols.
_PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Printable Latin and Cyrillic characters, which are unchanged by NFC and can be lowercased without context.
_PLAIN_WORD = "^[!-~¡-ɏЀ-џ]+$"
# The letters in that set, except the dotted capital I, whose lowercase form ends in a combining mark.
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-џ]+$"
_SPECIAL_TOKEN = r"<\|[a-z]+\|>"
# Byte-level vocabularies map these bytes to code points starting at 256, and all other bytes to themselves.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_WORD_END = [SimpleNamespace(id=-1)]


class WordEncoder:
    """Encodes batches of texts inside a task, caching up to ``2 ** slot_bits`` words.

    The cache is direct-mapped and stores each word's bytes, so hits are exact and collisions only cause evictions.
    Words too long for a slot are encoded once per batch. The cache is cleared when the token id buffer is full.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = 22):
        self._tokenizer = tokenizer
        self._prepares_plain_words = _has_supported_preprocessing(tokenizer)
        self._split = regex.compile(_PRETOKEN + "| ").findall
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros((1 << slot_bits, 3), np.int64)
        self._ids = np.zeros(_IDS_PER_SLOT << slot_bits, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> Encoded:
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        if self._prepares_plain_words:
            data, starts, ends = _normalise_words(data, starts, ends)
        sizes = ends - starts
        if self._used + len(data) > len(self._ids):
            self._slots, self._used = np.zeros(self._slots.shape, np.int64), 0

        low, high = _build_cache_keys(data, starts, sizes)
        slots = (mix64(low + high * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
        low = low.view(np.int64)
        high = high.view(np.int64)
        entries = self._slots.take(slots, axis=0)
        spans = entries[:, 2]
        misses = np.flatnonzero((entries[:, 0] != low) | (entries[:, 1] != high))
        words = binary_array(
            data[concat_ranges(starts[misses], sizes[misses])],
            lengths_to_offsets(sizes[misses]),
        )
        spans[misses] = self._learn(words)
        cacheable = misses[sizes[misses] <= _KEY_BYTES]
        self._slots[slots[cacheable]] = np.stack(
            [low[cacheable], high[cacheable], spans[cacheable]], axis=1
        )

        lengths = spans & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(spans >> 32, lengths)),
            lengths_to_offsets(lengths)[np.searchsorted(starts, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words, store their ids and return packed spans: buffer offset (high 32 bits) and id count (low 32)."""
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.large_string())
        is_plain, is_alpha, has_special = (
            np.asarray(pc.match_substring_regex(distinct, pattern))
            & self._prepares_plain_words
            for pattern in (_PLAIN_WORD, _PLAIN_LETTERS, _SPECIAL_TOKEN)
        )
        needs_split = is_plain & ~is_alpha & ~has_special
        needs_fallback = ~is_plain | has_special
        distinct, spans = distinct.to_numpy(zero_copy_only=False), np.zeros(
            len(distinct), np.int64
        )
        spans[is_alpha] = self._stored(
            *self._merged("\n \n".join(["", *distinct[is_alpha], ""]).lower())
        )
        pretokens = self._split(" ".join(["", *distinct[needs_split], ""]).lower())
        spans[needs_split] = self._stored(*self._merged("\n".join(pretokens)))
        spans[needs_fallback] = self._stored(
            *self._encode_any(distinct[needs_fallback].tolist())
        )
        return spans[dict_encoded.indices.to_numpy()]

    def _stored(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start + offsets[:-1] << 32 | np.diff(offsets)

    def _merged(self, pretokens: str) -> Encoded:
        """Encode words given as one pre-token per line, with a single-space line before and after each word."""
        pieces = codecs.charmap_decode(pretokens.encode(), "strict", _ALPHABET)[
            0
        ].split(_ALPHABET[ord("\n")])
        tokenize = self._tokenizer.model.tokenize
        space = _ALPHABET[ord(" ")]
        ids = np.array(
            [
                token.id
                for piece in pieces
                for token in (_WORD_END if piece == space else tokenize(piece))
            ]
        )
        ends = np.flatnonzero(ids < 0)
        return ids[ids >= 0], ends - np.arange(len(ends))

    def _encode_any(self, words: list[str]) -> Encoded:
        """Run the full tokenizer on small batches of words to amortise call overhead, then split the ids by offset."""
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        ids, starts = [], []
        for index in range(0, len(words), _WORDS_PER_CALL):
            text, base_offset = " " + " ".join(
                words[index : index + _WORDS_PER_CALL]
            ), int(word_offsets[index])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += [base_offset + start for start, _ in encoding.offsets]
        return np.array(ids, np.int32), np.searchsorted(starts, word_offsets)


def _normalise_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase leading capitals and split off a trailing comma or full stop, as the tokenizer would.

    This gives a word the same cache entry regardless of its position in a sentence.
    """
    data, first, last, second_last = (
        data.copy(),
        data[starts],
        data[ends - 1],
        data[ends - 2],
    )
    data[starts[(first >= ord("A")) & (first <= ord("Z"))]] += ord("a") - ord("A")
    to_split = np.flatnonzero(
        ((last == ord(",")) | (last == ord(".")))
        & (second_last >= ord("a"))
        & (second_last <= ord("z"))
    )
    return (
        data,
        np.insert(starts, to_split + 1, ends[to_split] - 1),
        np.insert(ends, to_split, ends[to_split] - 1),
    )


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and its length, capped at 16, into the low and high halves of a key."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
    sizes = np.minimum(sizes, _KEY_BYTES + 1)
    high = sizes.view(np.uint64) << np.uint64(56)
    long_words = np.flatnonzero(sizes > 8)
    high[long_words] |= (
        uint64_view[starts[long_words] + 8] & _HIGH_MASKS[sizes[long_words]]
    )
    return uint64_view[starts] & _LOW_MASKS[sizes], high


def _has_supported_preprocessing(tokenizer: Tokenizer) -> bool:
    """Return whether preprocessing is limited to NFC, lowercasing, ``_PRETOKEN`` splitting and byte-level mapping."""
    supported_steps = (
        normalizers.Sequence(
            [
                normalizers.NFC(),
                normalizers.Replace(Regex(r"\s+"), " "),
                normalizers.Lowercase(),
            ]
        ),
        pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(_PRETOKEN), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        ),
    )
    actual_config = [
        step and json.loads(step.__getstate__())
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    all_special = all(
        regex.fullmatch(_SPECIAL_TOKEN, token.content) and not token.normalized
        for token in added_tokens
    )
    return all_special and actual_config == [
        json.loads(step.__getstate__()) for step in supported_steps
    ]
