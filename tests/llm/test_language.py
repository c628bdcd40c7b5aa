"""Tests for language identification, evaluated by accuracy on held-out data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import language, queries
from gridcast.operators.reshape import from_records
from tests.compare import to_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, make_texts_df, generate_text


def make_labelled_df(spark, rows):
    return from_records(spark, rows, "text string, lang string").repartition(3)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(60, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(200 if lang == "north" else 20)
    ]
    return make_labelled_df(
        spark, [*rows, rows[0], (None, "void"), ("123", "void"), ("no label", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return language.fit(training, sample_per_language=50)


def predict_languages(model, texts):
    return model.predict(pa.array(texts), min_score=0.1).to_pylist()


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (7, 32), (8, 28), (100, 16)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = language.make_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_identifies_unseen_texts_with_any_single_classifier_inverted(model):
    assert model.languages == sorted(SYLLABLES)
    labels = list(SYLLABLES) * 10
    texts = [generate_text(30, 1000 + seed, lang) for seed, lang in enumerate(labels)]
    for flip_mask in np.eye(len(model.classifiers)):
        corrupted_model = replace(
            model, classifiers=model.classifiers * (1 - 2 * flip_mask[:, None])
        )
        assert [
            row["lang_pred"] for row in predict_languages(corrupted_model, texts)
        ] == labels


def test_mixed_language_text_is_ambiguous_and_long_text_is_not_truncated(model):
    mixed_texts = [
        f"{generate_text(n_words, 1, 'north')} {generate_text(200 - n_words, 2, 'south')}"
        for n_words in range(0, 201, 4)
    ]
    rows = predict_languages(model, mixed_texts)
    assert rows[0]["score"] > 0.8 and rows[-1]["score"] > 0.8
    assert any(row["ambiguous"] for row in rows[15:35]) and not any(
        row["ambiguous"] for row in rows[:10] + rows[-10:]
    )
    assert (
        predict_languages(
            model,
            [
                f"{generate_text(20_000, 1, 'west')} {generate_text(200_000, 2, 'south')}"
            ],
        )[0]["lang_pred"]
        == "south"
    )


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        language.fit(training.repartition(5), sample_per_language=50).classifiers,
        model.classifiers,
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    df = make_texts_df(spark, EDGE_CASE_TEXTS, [(None, "x"), (3, "x")]).withColumns(
        {"score": F.lit("old"), "record": F.lit(1)}
    )
    result = language.identify_languages(df, model).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.record == 1
    assert language.identify_languages(make_texts_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, False)), ([("a", "solo")], ("solo", 1.0, False))],
)
def test_prediction_is_trivial_with_fewer_than_two_languages(spark, rows, expected):
    result = language.identify_languages(
        make_texts_df(spark, ["text"]), language.fit(make_labelled_df(spark, rows))
    )
    assert to_tuples(result.drop("doc_id", "text")) == [expected]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    documents_df = queries.read_table(spark, data_dir, "documents")
    corrupted_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "spoiled"
    ).otherwise(F.col("lang"))
    documents_df.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = (
        queries.document_languages(spark, str(tmp_path))
        .join(documents_df, "doc_id")
        .toPandas()
    )
    assert len(result) == documents_df.count() and 0.2 < result.held_out.mean() < 0.3
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.98 and result.ambiguous.mean() < 0.01
