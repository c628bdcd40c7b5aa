"""Test the corpus pipeline end to end, and each stage on edge-case and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import byte_bpe, queries
from gridcast.operators.reshape import from_records
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_random_words,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)

EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "south", "web", None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (20, generate_text(100_000, 1), None, None, 5),
    *[(21, "twice", "south", "books", 5)] * 2,
    *[(None, "no id", "south", "books", 5)] * 2,
]


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    def make_row(doc_id, text, source="books"):
        return doc_id, text, languages[doc_id % 4], source, len(text)

    languages = list(SYLLABLES)
    sources = ["books", "code", "news", "wiki"]
    passage = generate_text(60, 999, "north")
    clean = [
        make_row(seed, generate_text(80, seed, languages[seed % 4]), sources[seed // 8])
        for seed in range(32)
    ]
    clean.append(make_row(32, f"{generate_text(80, 32, 'north')} {passage}"))
    rejected = [
        make_row(40, "12345 ---"),
        make_row(44, clean[0][1]),
        make_row(48, replace_random_words(clean[4][1], 1, 0)),
        make_row(52, passage),
    ]
    partial_duplicate = make_row(
        56,
        f"{generate_text(40, 56, 'north')} {passage} {generate_text(40, 57, 'north')}",
    )
    overrepresented = [
        make_row(seed, generate_text(30, seed, languages[seed % 4]), "web")
        for seed in range(100, 300)
    ]
    documents = from_records(
        spark,
        [*clean, *rejected, partial_duplicate, *overrepresented],
        DOCUMENTS_SCHEMA,
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    ranks = byte_bpe.read_ranks(spark, queries.tokenizer_file(queries.BYTE_RANKS))
    result = byte_bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), ranks).collect()
    expected = {doc_id: text for doc_id, text, *_ in clean} | {
        56: partial_duplicate[1].replace(f"{passage} ", "")
    }
    assert {
        row.doc_id: row.decoded.decode() for row in result if row.source != "web"
    } == expected
    assert Counter(row.source for row in result)["web"] == 96
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.token_ids) for row in result
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, data_dir, side_by_side, name
):
    def check(name):
        colliding_cols = dict.fromkeys(
            ["id", "ambiguous", "removed_words", "in_mix", "position", "token_ids"],
            F.lit("x"),
        )
        docs = (
            from_records(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
            .repartition(3)
            .withColumns(colliding_cols)
        )
        result = STAGES[name](spark, docs, data_dir)
        if name == "byte_bpe":
            expected = [
                (doc_id, bool(text), True) for doc_id, text, *_ in EDGE_CASE_ROWS
            ]
            assert_same_rows(
                to_tuples(
                    result.select("doc_id", F.col("n_tokens") > 0, "decodes_exactly")
                ),
                expected,
            )
            return
        expected_by_stage = {
            "language_id": [
                row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
            ],
            "near_dedup": EDGE_CASE_ROWS[:-3] + EDGE_CASE_ROWS[-2:],
        }
        assert result.dtypes == docs.select(corpus_pipeline.OUTPUT_COLUMNS).dtypes
        assert_same_rows(to_tuples(result), expected_by_stage.get(name, EDGE_CASE_ROWS))

    side_by_side(check)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, side_by_side, name):
    def check(name):
        assert (
            STAGES[name](
                spark, from_records(spark, [], DOCUMENTS_SCHEMA), data_dir
            ).collect()
            == []
        )

    side_by_side(check)
