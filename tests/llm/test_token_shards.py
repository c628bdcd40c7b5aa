"""Test grammar-compressed shards for lossless round trips, random access and token ID parity with the tokenizer."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.filesystem import Location
from gridcast.llm import grammar, queries, token_shards
from gridcast.llm.word_encoder import WordEncoder
from tests.compare import to_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, make_texts_df, generate_text

END_OF_DOCUMENT = queries.END_OF_DOCUMENT
# Whitespace, and characters that Unicode normalisation composes, decomposes, reorders or expands.
TRICKY_CHARACTERS = (
    " \n\u00a0\u2000e's1İ\u0301\u0344\u0323\u0f73\u0958\u1100\u1161\u212b"
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def definition(tokenizer_file):
    return Path(tokenizer_file.removeprefix("file://")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoders(definition):
    return [token_shards.TextEncoder(definition, by_word) for by_word in (False, True)]


def expected_documents(spark, tokenizer_file, df):
    tokenizer = Tokenizer.from_str(Location(spark, tokenizer_file).read().decode())
    start = 0
    for doc_id, text in to_tuples(
        df.select("doc_id", "text").orderBy("doc_id", "text")
    ):
        ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                END_OF_DOCUMENT,
            ],
            "<u4",
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(0, 3), max_size=60),
    strategies.integers(1, 20),
    strategies.data(),
)
def test_extract_matches_uncompressed_slice(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.int32)
    start, stop = sorted(data.draw(strategies.integers(0, len(ids))) for _ in range(2))
    compressed = grammar.compress(ids)
    assert compressed.extract(0, len(ids)).tolist() == ids.tolist()
    assert compressed.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_prefers_more_frequent_overlapping_pair():
    ids = [
        *(symbol for separator in range(10, 15) for symbol in (1, 2, 3, separator)),
        2,
        3,
        20,
        2,
        3,
    ]
    compressed = grammar.compress(np.array(ids))
    assert list(zip(compressed.left, compressed.right, compressed.lengths)) == [
        (2, 3, 2),
        (1, compressed.terminals, 3),
    ]


@pytest.mark.parametrize("unit", [[7], list(range(100))])
def test_repetitive_input_compresses_to_few_rules(unit):
    compressed = grammar.compress(np.resize(unit, 100_000))
    assert len(compressed.sequence) + 3 * len(compressed.lengths) < 1000


@pytest.mark.parametrize("width", [0, 1, 8, 9, 17, 40])
def test_bit_packing_round_trips_at_minimal_width(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 803)
    packed = grammar.pack(values)
    assert (
        grammar.unpack(packed).tolist() == values.tolist()
        and len(packed) <= 803 * width / 8 + 16
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text() | strategies.text(TRICKY_CHARACTERS), min_size=1, max_size=20
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    by_text, by_word = (encoder.encode(pa.array(texts)) for encoder in encoders)
    assert all(map(np.array_equal, by_text, by_word))


def test_encoders_agree_on_standalone_and_in_word_characters(encoders):
    texts = pa.array(
        [
            "_ A_b __'LL 7_. _a, It's_ _'s. . _.,".replace("_", chr(code))
            for code in range(0x600)
        ]
    )
    by_text, by_word = (encoder.encode(texts) for encoder in encoders)
    assert all(map(np.array_equal, by_text, by_word))


@pytest.mark.parametrize("slot_bits", [1, 8])
@pytest.mark.parametrize("normalises", [True, False])
def test_word_encoder_handles_slot_collisions_and_shared_prefixes(
    definition, slot_bits, normalises
):
    tokenizer = Tokenizer.from_str(definition)
    if not normalises:
        tokenizer.normalizer = None
    encoder = WordEncoder(tokenizer, slot_bits)
    prefix_texts = [
        " ".join("abcdefghijklmnopqr"[:size] + suffix for suffix in ("", "\0", "z"))
        for size in range(1, 19)
    ]
    for text in [
        *prefix_texts,
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "",
        *(generate_text(30, seed // 2) for seed in range(40)),
        *prefix_texts,
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_round_trip_by_document_and_range(
    spark, tmp_path, tokenizer_file, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        *(generate_text(40, seed) for seed in range(60)),
    ]
    df = make_texts_df(
        spark, texts, [(None, "no id"), (3, "x"), (3, "another")]
    ).withColumn("part", F.lit("clash"))
    path = str(tmp_path / "tokens")
    token_shards.write_shards(
        df, path, tokenizer_file, END_OF_DOCUMENT, by_word=by_word, shard_tokens=500
    )
    expected = list(expected_documents(spark, tokenizer_file, df))
    assert (
        to_tuples(token_shards.read_documents(spark, path).orderBy("start")) == expected
    )

    stream = b"".join(ids for *_, ids in expected)
    total = len(stream) // 4
    for start, stop in [
        (0, 1),
        (17, 17),
        (total - 2500, total - 3),
        (total - 5, total + 5),
        (total, total + 1),
    ]:
        chunks = to_tuples(
            token_shards.read_range(spark, path, start, stop).orderBy("start")
        )
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


def test_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path, tokenizer_file):
    token_shards.write_shards(
        make_texts_df(spark, []), str(tmp_path), tokenizer_file, END_OF_DOCUMENT
    )
    assert token_shards.read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_shards.write_shards(
            make_texts_df(spark, ["new"]),
            str(tmp_path),
            tokenizer_file,
            END_OF_DOCUMENT,
        )


def test_round_trip_query_computes_offsets_across_partitions(
    spark, data_dir, tokenizer_file, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = expected_documents(
        spark, tokenizer_file, queries.read_table(spark, data_dir, "documents")
    )
    result = queries.token_shard_round_trip(spark, data_dir)
    assert sorted(to_tuples(result)) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    ]
