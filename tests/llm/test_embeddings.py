"""Tests for near-duplicate embedding detection against brute-force cosine similarity."""

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import embeddings, queries
from gridcast.operators.reshape import from_records
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import reference_component_labels


def make_embeddings_df(spark, records, element_type="float"):
    return from_records(
        spark, records, f"vec_id long, embedding array<{element_type}>, label int"
    ).repartition(3)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def random_vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_cosine_clusters(records):
    ids, matrix, labels = map(np.array, zip(*records))
    adjacency = (
        (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_component_labels(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (
            vec_id,
            int(is_neighbor.sum()),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id, is_neighbor in zip(ids.tolist(), adjacency)
    ]


def test_fast_transform_matches_hadamard_matrix():
    assert np.array_equal(
        embeddings.hadamard_transform(np.eye(8)),
        np.kron(np.kron(*[[[1, 1], [1, -1]]] * 2), [[1, 1], [1, -1]]),
    )


def test_multiprobe_lsh_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(1)
    lsh = embeddings.CrossPolytopeLSH()
    unit_vectors = l2_normalize(rng.normal(size=(4000, 64)))
    codes = lsh.codes(unit_vectors)
    neighbor_codes = lsh.codes(random_vectors_at_cosine(unit_vectors, 0.93, rng))

    def collision_rate(left, right):
        return (left[..., None] == right[..., None, :]).any(axis=(1, 2, 3)).mean()

    assert (
        collision_rate(codes, neighbor_codes) > 0.997
        and collision_rate(codes[..., :1], neighbor_codes[..., :1]) < 0.9
    )
    assert collision_rate(codes, neighbor_codes[::-1]) < 0.002


def test_edges_are_counted_once_across_buckets_tiles_cliques_and_duplicates(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(embeddings, "_BLOCK_VECTORS", 25)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = np.random.default_rng(2)
    centers = l2_normalize(rng.normal(size=(100, 64)))
    chain = [centers[1]]
    for _ in range(15):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = random_vectors_at_cosine(np.tile(centers[0], (150, 1)), 0.99, rng)
    matrix = np.concatenate(
        [
            centers,
            chain,
            cluster,
            cluster[:20],
            cluster[:5],
            random_vectors_at_cosine(centers[2:], 0.9299, rng),
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    labels = (rng.random(len(matrix)) < 0.1).astype(int).tolist()
    records = list(zip(ids, matrix.astype(np.float32).tolist(), labels))
    assert_same_rows(
        to_tuples(embeddings.find_near_duplicates(make_embeddings_df(spark, records))),
        brute_force_cosine_clusters(records),
    )


def test_dense_cluster_edges_are_counted_without_tile_comparisons(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("A tile was compared.")

    monkeypatch.setattr(embeddings, "_link_tiles", fail_if_called)
    rng = np.random.default_rng(4)
    cluster = random_vectors_at_cosine(
        np.tile(l2_normalize(rng.normal(size=64)), (3000, 1)), 0.999, rng
    )
    result = embeddings.find_near_duplicates(
        make_embeddings_df(
            spark,
            [(vec_id, vector, 1) for vec_id, vector in enumerate(cluster.tolist())],
        )
    )
    assert to_tuples(result.select("n_links", "component_id")) == [(2999, 0)] * 3000


def test_handles_edge_case_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    high_dim_vector = np.random.default_rng(3).normal(size=3000)
    similarity_cases = [
        (20, [3.0, 4.0], 1, 2, 20),
        *[(21, [3e200, 4e200], 1, 2, 20)] * 2,
        (22, [3e-200, 4e-200], 1, 2, 20),
        (22, None, 1, 2, 20),
        (23, [3.0, 4.0, 0.0], 1, 0, 23),
        (24, [3.0, 4.0], None, 0, 24),
        (25, [3.0, 4.0], None, 0, 25),
        (None, [3.0, 4.0], 1, 0, None),
        (26, high_dim_vector.tolist(), 1, 1, 26),
        (27, (high_dim_vector + 0.01).tolist(), 1, 1, 26),
    ]
    cases = [
        *(
            (vec_id, vector, 1, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors)
        ),
        *similarity_cases,
    ]
    df = make_embeddings_df(spark, cases, "double").withColumns(
        {"id": F.lit(1), "n_links": F.lit(1)}
    )
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, _, n_links, component_id in cases
    ]
    assert_same_rows(to_tuples(embeddings.find_near_duplicates(df)), expected)
    assert embeddings.find_near_duplicates(
        make_embeddings_df(spark, []), label=None
    ).isEmpty()


def test_query_matches_brute_force_cosine_clusters(spark, data_dir):
    records = to_tuples(queries.read_table(spark, data_dir, "embeddings"))
    assert_same_rows(
        to_tuples(queries.embedding_duplicates(spark, data_dir)),
        brute_force_cosine_clusters(records),
    )
