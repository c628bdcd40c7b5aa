"""Near-duplicate document detection using ProbMinHash (Ertl, 2020).

Shingles are weighted by frequency, and documents are compared by probability Jaccard similarity. This reduces to
standard Jaccard similarity when no shingle repeats.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_row_indices
from gridcast.llm.banding import (
    LSHBanding,
    cluster_by_similarity,
    compute_sketches,
    tune_bands,
)
from gridcast.llm.columns import get_sortable_columns, unique_column_name
from gridcast.llm.shingles import Shingles
from gridcast.scratch import materialize, self_contained


def find_duplicate_clusters(
    documents: DataFrame, *, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its cluster) and ``kept`` (whether the two are equal).

    See :func:`find_copies` for options and text edge cases. Rows with the same id share a cluster. Rows with a null id
    have no cluster and are kept. Empty input gives empty output, and other columns are ignored.
    """
    ids_df = documents.select(F.col(doc_id).cast("long").alias("id"))
    clustered_df = ids_df.join(
        find_copies(documents, doc_id=doc_id, **options), "id", "left"
    )
    return clustered_df.select(
        "id", F.coalesce("class_id", "id"), F.isnull("class_id")
    ).toDF(doc_id, "class_id", "kept")


def remove_near_duplicates(
    documents: DataFrame, *, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster, breaking ties by ascending column values.

    All rows with a null id are kept. See :func:`find_copies` for options and text edge cases.
    """
    duplicates_df = find_copies(documents, doc_id=doc_id, **options)
    dup_id_col = unique_column_name(documents, "copy_id")
    rank_col = unique_column_name(documents, "place")
    dedup_window = Window.partitionBy(doc_id).orderBy(
        *get_sortable_columns(documents.schema)
    )
    ranked_df = documents.filter(F.isnotnull(doc_id)).withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    unique_by_id_df = ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)
    deduped_df = unique_by_id_df.join(
        duplicates_df.select(F.col("id").alias(dup_id_col)),
        F.col(doc_id) == F.col(dup_id_col),
        "left_anti",
    )
    return deduped_df.union(documents.filter(F.isnull(doc_id)))


@self_contained
def find_copies(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``id`` and ``class_id`` for each document transitively linked by similarity to a smaller integer id.

    A pair exactly at ``threshold`` is found with probability ``recall``. Recall is higher above the threshold, and
    pairs below it are never linked. Texts are compared without truncation. A text with fewer than ``shingle_words``
    words is linked only to its exact duplicates. Null or blank texts and null ids are never linked. Rows with the
    same id are treated as one document that combines the links of all its texts.
    """
    band_params = tune_bands(threshold, recall, max_hashes)
    banding = LSHBanding(
        prob_min_hash, threshold, shingle_words, *band_params, weighted=True
    )
    texts_df = documents.select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")
    ).dropna()
    sketches_df = materialize(compute_sketches(texts_df, banding), "sketches")
    return cluster_by_similarity(
        sketches_df,
        banding,
        lambda ids_df: texts_df.join(ids_df, "id", "left_semi").distinct(),
    )


def prob_min_hash(shingles: Shingles, size: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the first shingle to arrive in each of ``size`` registers.

    Each shingle is a Poisson process seeded by its hash, with a rate equal to its count, and each arrival goes to a
    random register. A shingle stops once its arrival time reaches the maximum over its text's registers, since it can
    no longer update any. A text with n shingles thus needs about ``n + size * log(size)`` samples, not ``n * size``.
    """
    min_times = np.full((len(shingles.sizes), size), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    text_idx = offsets_to_row_indices(shingles.bounds)
    hashes = shingles.hashes
    rates = shingles.counts
    elapsed, n_samples = np.zeros(len(hashes)), 0
    while len(hashes):
        counters = np.arange(
            n_samples + 1, n_samples + n_samples // 3 + 2, dtype=np.uint64
        )
        bits = mix64(counters[:, None] * GOLDEN_RATIO_64 + hashes).view(np.int64)
        interarrival_times = -np.log(((bits & 0xFFFFFFFFFF) + 0.5) * 0.5**40)
        arrival_times = elapsed + interarrival_times.cumsum(axis=0) / rates
        flat_times = arrival_times.ravel()
        registers = (text_idx * size + ((bits >> 40 & 0xFFFFFF) * size >> 24)).ravel()
        np.minimum.at(min_times.ravel(), registers, flat_times)
        earliest_idx = np.flatnonzero(min_times.ravel()[registers] == flat_times)
        signatures.ravel()[registers[earliest_idx]] = hashes[earliest_idx % len(hashes)]

        active = np.flatnonzero(arrival_times[-1] < min_times.max(axis=1)[text_idx])
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        elapsed = arrival_times[-1][active]
        n_samples += len(counters)
    return signatures
