"""Tests for near-duplicate document detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import banding, near_duplicates, queries
from gridcast.llm.arrays import GOLDEN_RATIO_64, mix64
from gridcast.llm.components import connected_components
from gridcast.llm.shingles import Shingles
from gridcast.operators.reshape import from_records
from gridcast.scratch import materialize
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    jaccard,
    reference_component_labels,
    make_texts_df,
    generate_text,
    shingle_counts,
)


def probability_jaccard(left, right):
    x, y = (
        np.array([counts[shingle] for shingle in left | right])
        for counts in (left, right)
    )
    return sum(
        1 / np.maximum(x / left[shingle], y / right[shingle]).sum()
        for shingle in left.keys() & right.keys()
    )


def brute_force_clusters(texts, similarity=probability_jaccard):
    counts = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    shingle_hashes = {
        doc_id: set(map(hash, doc_shingles)) for doc_id, doc_shingles in counts.items()
    }

    def is_near_duplicate(left, right):
        if shingle_hashes[left].isdisjoint(shingle_hashes[right]):
            return False
        common_weight = sum(
            count for shingle, count in counts[left].items() if shingle in counts[right]
        )
        return (
            common_weight >= 0.5 * counts[left].total()
            and similarity(counts[left], counts[right]) >= 0.8 - 1e-9
        )

    return reference_component_labels(
        texts, (pair for pair in combinations(texts, 2) if is_near_duplicate(*pair))
    )


def make_random_letter_texts():
    rng = random.Random(1)
    return [
        " ".join(rng.choices("abcdefg", [rng.random() ** 3 for _ in range(7)], k=40))
        for _ in range(12)
    ]


def test_exact_similarities_match_reference_implementations():
    texts = [*make_random_letter_texts(), "", "A\tb"]
    shingles, (left, right) = Shingles(pa.array(texts), 2), np.indices(
        (len(texts), len(texts))
    ).reshape(2, -1)
    pairs = [
        (shingle_counts(texts[i], 2), shingle_counts(texts[j], 2))
        for i, j in zip(left, right)
    ]
    assert np.allclose(
        shingles.probability_jaccard(left, right),
        [probability_jaccard(*pair) for pair in pairs],
    )
    assert np.allclose(
        shingles.jaccard(left, right), [jaccard(*pair) for pair in pairs]
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_similarity_upper_bound_holds_and_is_tight_for_near_duplicates(weighted):
    texts = [
        *make_random_letter_texts(),
        "",
        *(replace_random_words(generate_text(200, 1), 4, seed) for seed in range(9)),
    ]
    shingles = Shingles(pa.array(texts), 2)
    indices = np.arange(len(texts))
    similarity = shingles.probability_jaccard if weighted else shingles.jaccard
    exact = similarity(
        np.repeat(indices, len(texts)), np.tile(indices, len(texts))
    ).reshape(len(texts), -1)
    slack = shingles.upper_bounds(indices, indices, weighted) - exact
    assert slack.min() >= 0 and slack[-9:, -9:].max() < 0.04


def test_register_match_rate_estimates_probability_jaccard():
    shingles, (left, right) = Shingles(
        pa.array(make_random_letter_texts()), 1
    ), np.triu_indices(12, 1)
    signatures = near_duplicates.prob_min_hash(shingles, 4096)
    match_rate = (signatures[left] == signatures[right]).mean(axis=1)
    assert abs(match_rate - shingles.probability_jaccard(left, right)).max() < 0.035
    assert abs(match_rate - shingles.jaccard(left, right)).max() > 0.2


def test_early_stopping_does_not_change_signature():
    shingles = Shingles(
        pa.array([f"{generate_text(200, 1)} {generate_text(30, 1)}"]), 5
    )
    n_registers = 16
    bits = mix64(
        np.arange(1, 400, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64 + shingles.hashes
    )
    arrival_times = (
        -np.log((bits % 2**40 + 0.5) / 2**40).cumsum(axis=0) / shingles.counts
    )
    min_indices = [
        np.where(bits >> 60 == register, arrival_times, np.inf).min(axis=0).argmin()
        for register in range(n_registers)
    ]
    assert near_duplicates.prob_min_hash(shingles, n_registers).tolist() == [
        shingles.hashes[min_indices].tolist()
    ]


def test_tune_bands_maximizes_band_width_for_target_recall():
    assert banding.tune_bands(0.8, 0.9999, 192) == (31, 6)
    with pytest.raises(ValueError, match="at least 6 hashes"):
        banding.tune_bands(0.8, 0.9999, 5)


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        *random_edges,
        (7000, 7000),
    ]
    expected = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(from_records(spark, edges, "left long, right long"))
    assert_same_rows(
        to_tuples(result), [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_no_edges_are_lost_when_a_single_bucket_spans_many_tiles(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(banding, "_BLOCK_BYTES", 15_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        replace_random_words(generate_text(100, seed % 3), seed % 4, seed)
        for seed in range(90)
    ]
    single_bucket_lsh = banding.LSHBanding(
        lambda shingles, _: np.zeros((len(shingles.sizes), 1), np.uint64), 0.8, 5, 1, 1
    )
    df = make_texts_df(spark, texts).toDF("id", "text")
    sketches_df = materialize(banding.compute_sketches(df, single_bucket_lsh))
    result = banding.cluster_by_similarity(
        sketches_df, single_bucket_lsh, lambda ids_df: df.join(ids_df, "id")
    )
    expected = brute_force_clusters(dict(enumerate(texts)), jaccard)
    assert 3 < len(set(expected.values())) < 40
    assert_same_rows(
        to_tuples(result), [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_clustering_handles_chains_dense_clusters_threshold_ties_and_edge_cases(spark):
    chain = [generate_text(150, 1)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 2, seed))
    dense_cluster = [
        replace_random_words(generate_text(100, 2), seed % 5, seed)
        for seed in range(80)
    ]
    threshold_boundary_texts = [
        generate_text(104, 3),
        generate_text(84, 3),
        generate_text(104, 4),
        generate_text(83, 4),
    ]
    texts = [
        *chain,
        *dense_cluster,
        *threshold_boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X ",
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    long_text = generate_text(200_000, 5)
    extra_rows = [
        (None, dense_cluster[0]),
        (0, texts[0]),
        (500, long_text),
        (501, replace_random_words(long_text, 50, 1)),
        (502, long_text[: len(long_text) // 2]),
    ]
    df = make_texts_df(spark, texts, extra_rows).withColumns(
        {"id": F.lit(1), "class_id": F.lit(1)}
    )
    assignments = [
        *expected.items(),
        (None, None),
        (0, 0),
        (500, 500),
        (501, 500),
        (502, 502),
    ]
    result = near_duplicates.find_duplicate_clusters(df)
    assert_same_rows(
        to_tuples(result),
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in assignments
        ],
    )


def test_deduplication_keeps_one_full_row_per_cluster_and_id(spark):
    text = generate_text(80, 1)
    null_id_rows = [(None, "no id")] * 2
    df = make_texts_df(
        spark,
        [text, text.upper(), None, None],
        [(0, text), (7, "b"), (7, "a"), *null_id_rows],
    )
    result = near_duplicates.remove_near_duplicates(
        df.withColumns({"place": F.lit(5), "copy_id": F.lit(6)})
    )
    assert_same_rows(
        to_tuples(result),
        [
            (*row, 5, 6)
            for row in [(0, text), (2, None), (3, None), (7, "a"), *null_id_rows]
        ],
    )
    assert near_duplicates.find_duplicate_clusters(make_texts_df(spark, [])).isEmpty()


def test_query_matches_brute_force_clusters(spark, data_dir):
    documents_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    expected = brute_force_clusters(dict(to_tuples(documents_df)))
    assert len(set(expected.values())) < len(expected)
    assert (
        dict(to_tuples(queries.document_duplicates(spark, data_dir).drop("kept")))
        == expected
    )
