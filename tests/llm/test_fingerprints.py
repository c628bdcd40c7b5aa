"""Tests for document fingerprints against exact Jaccard similarity."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.__main__ import main
from gridcast.llm.fingerprints import Fingerprinter
from gridcast.llm.queries import document_fingerprints
from gridcast.operators.reshape import from_records
from tests.compare import to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    jaccard,
    make_texts_df,
    get_executed_plan,
    generate_text,
    shingle_counts,
)


def likeness(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = from_records(spark, pairs, "left string, right string")
    fingerprints_df = pairs_df.select(
        *(
            fingerprinter.fingerprint(F.col(column)).alias(column)
            for column in pairs_df.columns
        )
    )
    fingerprints_df = from_records(
        spark, to_tuples(fingerprints_df), fingerprints_df.schema
    )
    return np.array(
        to_tuples(
            fingerprints_df.select(
                fingerprinter.likeness(F.col("left"), F.col("right"))
            )
        )
    ).ravel()


@pytest.mark.parametrize(("length", "edits"), [(12, 1), (60, 3), (600, 30), (60, 60)])
@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_bins(
    spark, length, edits, bits
):
    pairs = [
        (text, replace_random_words(text, edits, seed))
        for seed in range(150)
        for text in [generate_text(length, seed)]
    ]
    errors = likeness(spark, pairs, Fingerprinter(bits=bits)) - [
        jaccard(*map(shingle_counts, pair)) for pair in pairs
    ]
    assert abs(np.median(errors)) < 0.025 and errors.std() < (
        0.11 if bits == 1 else 0.06
    )


def test_fingerprint_ignores_case_and_whitespace_and_covers_full_text(spark):
    prefix = generate_text(20_000, 1)
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("One two", " one\tTWO\n"),
        (prefix, prefix.upper()),
    ]
    *equivalent_scores, shared_prefix_score = likeness(
        spark,
        [
            *equivalent_pairs,
            (
                f"{prefix} {generate_text(20_000, 2)}",
                f"{prefix} {generate_text(20_000, 3)}",
            ),
        ],
    )
    assert equivalent_scores == [1.0] * 4 and shared_prefix_score == pytest.approx(
        1 / 3, abs=0.13
    )


def test_fingerprints_all_edge_case_and_duplicate_rows(spark):
    df = make_texts_df(spark, EDGE_CASE_TEXTS, [(None, "x"), (3, "x")]).withColumn(
        "fingerprint", F.lit(0)
    )
    result = to_tuples(Fingerprinter().with_fingerprint(df))
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    assert all(re.fullmatch("[0-9a-f]{128}", fingerprint) for *_, fingerprint in result)
    assert len({fingerprint for _, text, fingerprint in result if text == "x"}) == 1
    assert Fingerprinter().with_fingerprint(make_texts_df(spark, [])).isEmpty()


def test_similarity_is_null_for_null_fingerprint(spark):
    similarity = Fingerprinter().likeness(F.lit("0" * 128), F.lit(None).cast("string"))
    assert to_tuples(spark.range(1).select(similarity)) == [(None,)]


def test_query_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(document_fingerprints(spark, data_dir)),
    )


def test_cli_writes_fingerprints(spark, tmp_path):
    make_texts_df(spark, ["one", "two"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "document-fingerprints",
            "--input",
            str(tmp_path),
            "--save-to",
            str(tmp_path / "saved"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved"))
        .select("fingerprint")
        .distinct()
        .count()
        == 2
    )
