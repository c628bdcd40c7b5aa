"""Byte-level BPE encoding and decoding using a rank table. Neither operation requires a shuffle."""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.filesystem import Location
from gridcast.llm.arrays import (
    binary_array,
    slice_by_size,
    flatten_bytes,
    list_array,
    list_offsets,
    struct_array,
    row_sums,
)
from gridcast.llm.byte_merges import BPEMerger
from gridcast.llm.columns import SLICE_BYTES, map_texts, with_struct_fields
from gridcast.llm.piece_cache import Encoded, PieceCache
from gridcast.shipping import cache_per_worker

# Pre-tokenization pattern for the GPT-2 family of vocabularies. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """Read a ``.tiktoken`` file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = Location(spark, path).read().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some single byte, so it cannot encode every text."
        )
    return ranks


def encode(
    df: DataFrame, ranks: Ranks, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Tokenize the full text in ``text_col`` and add the token ids as ``ids_col``. Special tokens are not recognized.

    Null or empty text produces an empty array. Rows are encoded independently, so duplicate rows are preserved and
    empty input produces empty output. An existing ``ids_col`` is overwritten; all other columns pass through.
    """
    get_encoder = cache_per_worker(df.sparkSession, Encoder, ranks)
    return df.withColumn(
        ids_col,
        map_texts(lambda texts: get_encoder().encode(texts), "array<int>", text_col),
    )


def decode(
    df: DataFrame,
    ranks: Ranks,
    ids_col: str = "token_ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` into the binary column ``decoded_col``. The ids of a full text decode to its UTF-8 bytes.

    A null or empty array decodes to empty bytes, and an array containing a null or unknown id decodes to null.
    Other columns and duplicate rows are handled as in :func:`encode`.
    """
    get_decoder = cache_per_worker(df.sparkSession, Decoder, ranks)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(np.diff(list_offsets(id_lists)), SLICE_BYTES):
                yield get_decoder().decode(id_lists[chunk])

    return df.withColumn(decoded_col, decode_udf(ids_col))


def round_trip(df: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Apply the equivalent of :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    get_codec = cache_per_worker(
        df.sparkSession, lambda: (Encoder(ranks), Decoder(ranks))
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = get_codec()
        token_ids = encoder.encode(texts)
        return struct_array(token_ids=token_ids, decoded=decoder.decode(token_ids))

    return with_struct_fields(
        df,
        map_texts(encode_and_decode, "token_ids array<int>, decoded binary", text_col),
    )


class Encoder:
    """Encodes batches of texts inside a Spark task."""

    def __init__(self, ranks: Ranks):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merger = BPEMerger(ranks)
        self._cache = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return list_array(
            *self._cache.encode(
                binary_array(data, offsets), np.searchsorted(offsets, text_offsets)
            )
        )

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        pretokens = pa.array(
            list(map(self._split, pieces)), pa.list_(pa.large_binary())
        )
        ids, offsets = self._merger.encode(pretokens.flatten())
        return ids, offsets[list_offsets(pretokens)]


class Decoder:
    """Decodes batches of token id lists inside a Spark task."""

    def __init__(self, ranks: Ranks):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        id_offsets = list_offsets(id_lists)
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        data, token_offsets = flatten_bytes(tokens)
        decoded = binary_array(data, token_offsets[id_offsets]).cast(pa.binary())
        if not tokens.null_count:
            return decoded
        return pc.if_else(
            row_sums(tokens.is_null().cast(pa.int64()).to_numpy(), id_offsets) == 0,
            decoded,
            None,
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow a non-whitespace character.

    The split pattern never matches or looks ahead across these boundaries, so the text between two of them can be
    encoded independently. In UTF-8, non-ASCII whitespace starts with 0xC2 (two bytes) or 0xE1-0xE3 (three bytes).
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    follows_non_whitespace = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return ((current == ord(" ")) | (current == ord("\n"))) & follows_non_whitespace
