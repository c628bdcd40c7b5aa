"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from gridcast.llm import byte_bpe, queries
from gridcast.llm.arrays import lengths_to_offsets, random_bits
from gridcast.llm.perfect_hash import PerfectHash
from gridcast.llm.piece_cache import PieceCache
from gridcast.operators.reshape import from_records
from tests.compare import to_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, make_texts_df, generate_text


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, queries.tokenizer_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return make_reference_encoder(ranks)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("size", [1, 2, 7, 20_000])
def test_perfect_hash_is_bijective_and_keeps_unknown_keys_in_range(size):
    perfect_hash = PerfectHash(random_bits(size))
    assert sorted(perfect_hash(random_bits(size))) == list(range(size))
    assert set(perfect_hash(random_bits(1000, seed=9))) <= set(range(size))


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text() | strategies.text("ab 's\n\u00a0é1.", max_size=150),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_texts(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


def test_splitting_matches_tiktoken_for_assigned_unicode_characters(encoder, library):
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(
        f"a{char} {char}1"
        for char in assigned_chars[:0x3100] + assigned_chars[0x3100::37]
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [library(text)]


@pytest.mark.parametrize("length", [2, 3, 4, 7, 8, 31, 63, 64, 65, 500])
def test_ties_merge_leftmost_first_and_whole_tokens_skip_merging(length):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aaa",
        b"aa",
        b"ba",
        b"ab",
        b"aaaa",
        b"xyz",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [(pattern * length)[:length] for pattern in ("a", "ab", "aab", "xyz")]
    assert byte_bpe.Encoder(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_cache_resets_when_full_without_changing_token_ids():
    cache_misses = []

    def encode_code_points(pieces):
        cache_misses.extend(pieces)
        return np.array(
            [ord(char) for piece in pieces for char in piece]
        ), lengths_to_offsets(list(map(len, pieces)))

    cache = PieceCache(encode_code_points, capacity=2)
    for pieces in (["ab", "c", "ab"], ["c", "d"], ["ab"]):
        ids, _ = cache.encode(pa.array(pieces), np.array([0, len(pieces)]))
        assert "".join(map(chr, ids)) == "".join(pieces)
    assert cache_misses == ["ab", "c", "d", "ab"]


def test_round_trip_handles_edge_cases_duplicates_and_column_collisions(
    spark, ranks, library
):
    df = make_texts_df(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(400_000, 1)],
        [(None, "no id"), (3, "x")],
    )
    df = df.withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1), "note": F.lit("stays")}
    )
    result = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).toArrow().to_pylist()
    assert len(result) == len(EDGE_CASE_TEXTS) + 3
    for row in result:
        assert row["token_ids"] == library(row["text"]) and row["note"] == "stays"
        assert row["decoded"] == (row["text"] or "").encode()
    assert byte_bpe.decode(
        byte_bpe.encode(make_texts_df(spark, []), ranks), ranks
    ).isEmpty()


def test_decode_returns_null_for_unknown_token_ids(spark, ranks):
    id_lists = [
        None,
        [],
        [ranks[b"a"]],
        [ranks[b"a"], None],
        [-5],
        [len(ranks)],
        [10**9],
    ]
    df = from_records(spark, [(ids,) for ids in id_lists], "token_ids array<int>")
    assert to_tuples(byte_bpe.decode(df, ranks).select("decoded")) == [
        (b"",),
        (b"",),
        (b"a",),
        *[(None,)] * 4,
    ]


def test_query_digests_match_tiktoken(spark, data_dir, library):
    def compute_digests(text):
        ids = library(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    documents = to_tuples(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in documents]
    assert sorted(to_tuples(queries.byte_bpe_round_trip(spark, data_dir))) == sorted(
        expected
    )
