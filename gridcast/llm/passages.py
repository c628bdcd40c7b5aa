"""Passage-level deduplication: remove passages that already appear in an earlier document.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity and clustered into connected components,
which catches duplicates even after edits. Paragraph matching misses passages that were pasted into the middle of a
paragraph or rewrapped, so an exact match on repeated runs of words covers those; see
:mod:`gridcast.llm.verbatim`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    lengths_to_offsets,
    list_array,
    random_bits,
    struct_array,
)
from gridcast.llm.banding import (
    LSHBanding,
    cluster_by_similarity,
    compute_sketches,
    tune_bands,
)
from gridcast.llm.columns import let, map_texts, unique_column_name, with_struct_fields
from gridcast.llm.key_tables import materialize_key_table
from gridcast.llm.shingles import Shingles, find_word_boundaries
from gridcast.llm.verbatim import TEXT_KEY, repeated_runs, with_first_doc_id
from gridcast.scratch import materialize, self_contained

_PARAGRAPH_BREAK = "\n"


def remove_duplicate_passages(
    documents: DataFrame,
    *,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    max_hashes: int = 64,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages from each full text that appear in an earlier document (one with a smaller integer id).

    A paragraph (line) of any length is a duplicate if it is transitively linked, at similarity ``threshold`` or higher,
    to a paragraph in an earlier document. Duplicate paragraphs are removed if they total at least ``min_words`` words,
    alone or consecutively (ignoring blank lines). Any run of ``min_words`` words found in an earlier document is also
    removed, ignoring case and whitespace. A paragraph pair exactly at the threshold is found with probability
    ``recall``. Shorter duplicates and duplicates within a single document are kept.

    Every row is returned with its deduplicated ``text``, ``removed_spans`` (``start`` and ``end`` code point offsets
    in the original text), ``removed_words`` and ``removed_paragraphs``. Null texts stay null, and fully duplicated
    texts become empty. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Empty input gives empty output. Existing columns with the same names as the new ones are
    overwritten; all others pass through.
    """
    key_cols = [F.col(doc_id).cast("long"), F.xxhash64(text)]
    texts_df = documents.select(*key_cols, text).toDF(*TEXT_KEY, "text").dropna()
    banding = LSHBanding(
        min_hash, threshold, shingle_words, *tune_bands(threshold, recall, max_hashes)
    )
    paragraphs_df = repeated_paragraphs(texts_df, banding)
    runs_df = repeated_runs(texts_df, min_words).select(
        *TEXT_KEY, F.array("start", "end").alias("run")
    )
    duplicates = paragraphs_df.unionByName(runs_df, allowMissingColumns=True).groupBy(
        *TEXT_KEY
    )
    duplicates = duplicates.agg(
        F.collect_set("paragraph").alias("paragraphs"),
        F.collect_set("run").alias("runs"),
        F.sum("n_words").alias("n_words"),
    )
    duplicates = duplicates.filter(
        (F.col("n_words") >= min_words) | (F.size("runs") > 0)
    ).drop("n_words")

    temp_col = unique_column_name(documents, "repeats")
    dup_struct = F.col(temp_col)
    join_condition = [
        key_col == dup_struct[field] for key_col, field in zip(key_cols, TEXT_KEY)
    ]
    joined_df = documents.join(
        duplicates.select(F.struct("*").alias(temp_col)), join_condition, "left"
    )
    fields = "removed_spans array<struct<start:long,end:long>>, removed_words long, removed_paragraphs int"
    remove_spans = partial(_remove_duplicate_spans, min_words)
    result = map_texts(
        remove_spans,
        f"text string, {fields}",
        text,
        dup_struct["paragraphs"],
        dup_struct["runs"],
    )
    return with_struct_fields(
        joined_df, result.cast(f"struct<`{text}` string, {fields}>")
    ).drop(temp_col)


@self_contained
def repeated_paragraphs(texts: DataFrame, banding: LSHBanding) -> DataFrame:
    """Return the key, ``paragraph`` index and ``n_words`` of paragraphs whose cluster occurs in an earlier document."""
    paragraphs_df = texts.select(
        *TEXT_KEY,
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    sketches_df = compute_sketches(
        paragraphs_df.filter(F.col("text") != ""), banding, counted=True
    )
    sketches_df = materialize(
        sketches_df.withColumn("id", F.monotonically_increasing_id()), "sketches"
    )
    locations_df = sketches_df.select("id", *TEXT_KEY, "paragraph", "n_words")

    def fetch_paragraph_texts(ids_df: DataFrame) -> DataFrame:
        requested_df = (
            locations_df.join(ids_df, "id")
            .groupBy(*TEXT_KEY)
            .agg(F.collect_list(F.struct("id", "paragraph")).alias("own"))
        )
        paragraph_texts = let(
            F.split("text", _PARAGRAPH_BREAK),
            lambda lines: F.transform(
                "own",
                lambda location: F.struct(location["id"], lines[location["paragraph"]]),
            ),
        )
        return (
            texts.join(requested_df, TEXT_KEY)
            .dropDuplicates(TEXT_KEY)
            .select(F.inline(paragraph_texts))
            .toDF("id", "text")
        )

    clusters_df = cluster_by_similarity(sketches_df, banding, fetch_paragraph_texts)
    members_df = clusters_df.union(
        clusters_df.select("class_id", "class_id").distinct()
    )
    member_locations_df = with_first_doc_id(
        materialize_key_table(locations_df.join(members_df, "id"), "classed"),
        "class_id",
    )
    return member_locations_df.filter(F.col("doc_id") > F.col("first_doc_id")).select(
        *TEXT_KEY, "paragraph", "n_words"
    )


def min_hash(shingles: Shingles, size: int) -> np.ndarray:
    """Compute each text's MinHash signature: its minimum shingle hash under each of ``size`` random multipliers."""
    signatures = np.zeros((len(shingles.sizes), size), np.uint64)
    non_empty = np.flatnonzero(shingles.sizes)
    for column, multiplier in enumerate(random_bits(size, seed=1) | np.uint64(1)):
        signatures[non_empty, column] = np.minimum.reduceat(
            shingles.hashes * multiplier, shingles.bounds[non_empty]
        )
    return signatures


def _remove_duplicate_spans(
    min_words: int, texts: pa.Array, paragraphs: pa.ListArray, runs: pa.ListArray
) -> pa.StructArray:
    has_duplicates = paragraphs.is_valid()
    span_counts, word_counts, paragraph_counts = np.zeros((3, len(texts)), np.int64)
    cleaned_texts = []
    removed_spans = [np.zeros((0, 2), np.int64)]
    for row in np.flatnonzero(has_duplicates):
        text = texts[row].as_py()
        row_runs = runs[row].values.flatten().to_numpy().reshape(-1, 2)
        row_paragraphs = paragraphs[row].values.to_numpy()
        row_spans, word_counts[row], paragraph_counts[row] = _find_spans_to_remove(
            text, row_paragraphs, row_runs, min_words
        )
        retained_spans = np.concatenate([[0], row_spans.ravel(), [len(text)]]).reshape(
            -1, 2
        )
        cleaned_texts.append("".join(text[start:end] for start, end in retained_spans))
        removed_spans.append(row_spans)
        span_counts[row] = len(row_spans)
    starts, ends = np.concatenate(removed_spans).T
    return struct_array(
        text=pc.replace_with_mask(
            texts, has_duplicates, pa.array(cleaned_texts, texts.type)
        ),
        removed_spans=list_array(
            struct_array(start=starts, end=ends), lengths_to_offsets(span_counts)
        ),
        removed_words=word_counts,
        removed_paragraphs=paragraph_counts.astype(np.int32),
    )


def _find_spans_to_remove(
    text: str, paragraphs: np.ndarray, runs: np.ndarray, min_words: int
) -> tuple[np.ndarray, int, int]:
    """Return the disjoint character spans to remove, with the counts of removed words and duplicate paragraphs.

    The spans cover all ``runs``, plus any consecutive ``paragraphs`` that total at least ``min_words`` words.
    Each span includes its trailing whitespace, or its leading whitespace if it ends a line, leaving one separator.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    starts, ends = find_word_boundaries(code_points)
    line_idx = np.searchsorted(
        np.flatnonzero(code_points == ord(_PARAGRAPH_BREAK)), starts
    )
    run_start_counts, run_end_counts = (
        np.bincount(offsets, minlength=len(starts) + 1) for offsets in runs.T
    )
    in_dup_paragraph = np.isin(line_idx, paragraphs)
    passage_ids = np.cumsum(~in_dup_paragraph)
    in_dup_paragraph &= (
        np.bincount(passage_ids, in_dup_paragraph)[passage_ids] >= min_words
    )
    remove_mask = (
        np.cumsum(run_start_counts - run_end_counts)[:-1] > 0
    ) | in_dup_paragraph
    start_word, end_word = (
        np.flatnonzero(np.diff(remove_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )

    gap_starts = np.append(0, ends)
    gap_ends = np.append(starts, len(text))
    ends_line = (np.append(line_idx, -1)[end_word] != line_idx[end_word - 1]) & (
        start_word > 0
    )
    span_starts = np.where(
        ends_line | (start_word == 0), gap_starts[start_word], gap_ends[start_word]
    )
    span_ends = np.where(ends_line, gap_starts[end_word], gap_ends[end_word])
    return (
        np.stack([span_starts, span_ends], axis=1),
        remove_mask.sum(),
        len(np.unique(line_idx[in_dup_paragraph])),
    )
