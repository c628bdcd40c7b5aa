"""Find every n-word window that also occurs in an earlier document, without shuffling one row per word.

The *anchor* of a window is the minimum hash of its (n / 2)-word shingles, so identical windows have the same anchor
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor and are merged into a
*span*, giving about one span per n / 4 words. A span found in an earlier document is a duplicate in full. Windows are
compared individually only where different spans share an anchor, such as at the ends of a passage. Word sequences
are compared by their 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    lengths_to_offsets,
    list_array,
    list_offsets,
    offsets_to_row_indices,
    concat_ranges,
    struct_array,
    find_run_offsets,
)
from gridcast.llm.columns import map_texts
from gridcast.llm.key_tables import materialize_key_table
from gridcast.llm.shingles import Words
from gridcast.operators.joins import null_safe_join
from gridcast.scratch import materialize, self_contained

# The text hash distinguishes rows with duplicate ids.
TEXT_KEY = ["doc_id", "text_hash"]

_RUN_FIELDS = "content long, start long, end long"


@self_contained
def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the key and the ``start`` and ``end`` word offsets of spans that exactly cover the duplicate windows."""
    runs_col = map_texts(
        partial(_find_candidate_spans, window),
        f"array<struct<anchor long, {_RUN_FIELDS}>>",
        "text",
    )
    spans = _materialize_runs(texts.withColumn("runs", runs_col))
    anchors = spans.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("content") < F.max("content")).alias("varies"),
    )
    shared_anchors = materialize_key_table(
        anchors.filter("shared").select("anchor", "varies"), "anchors"
    )
    candidates = materialize_key_table(
        spans.join(shared_anchors, "anchor").drop("anchor"), "suspects"
    )
    candidates = materialize_key_table(
        with_first_doc_id(candidates, "content"), "suspects"
    )
    is_duplicate = F.col("doc_id") > F.col("first_doc_id")

    unresolved = candidates.filter(F.col("varies") & ~is_duplicate).groupBy(*TEXT_KEY)
    unresolved = texts.join(
        unresolved.agg(F.collect_set(F.struct("start", "end")).alias("stretches")),
        TEXT_KEY,
    )
    runs_col = map_texts(
        partial(_hash_windows, window),
        f"array<struct<{_RUN_FIELDS}>>",
        "text",
        "stretches",
    )
    windows = with_first_doc_id(
        _materialize_runs(unresolved.withColumn("runs", runs_col)), "content"
    )
    return (
        candidates.drop("varies")
        .unionByName(windows)
        .filter(is_duplicate)
        .select(*TEXT_KEY, "start", "end")
    )


def with_first_doc_id(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``first_doc_id``, the minimum ``doc_id`` in each row's group. Groups can be arbitrarily large."""
    return null_safe_join(
        df,
        df.groupBy(group_col).agg(F.min("doc_id").alias("first_doc_id")),
        [group_col],
        "inner",
    )


def _materialize_runs(texts: DataFrame) -> DataFrame:
    return materialize(texts.select(*TEXT_KEY, F.inline("runs")), "runs")


def _find_candidate_spans(window: int, texts: pa.Array) -> pa.ListArray:
    words = Words(texts)
    shingle_size = (window + 1) // 2
    min_hashes = words.hash_runs(
        np.arange(words.bounds[-1] - shingle_size + 1), shingle_size
    )
    width = 1
    while step := min(width, window - shingle_size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    text_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
    run_offsets = find_run_offsets(min_hashes[window_starts], text_indices)
    span_starts = window_starts[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + window - 1
    local_starts = span_starts - words.bounds[text_indices[run_offsets[:-1]]]
    spans = struct_array(
        anchor=min_hashes[span_starts].view(np.int64),
        content=words.hash_runs(span_starts, lengths).view(np.int64),
        start=local_starts,
        end=local_starts + lengths,
    )
    return list_array(
        spans, np.searchsorted(run_offsets, lengths_to_offsets(window_counts))
    )


def _hash_windows(
    window: int, texts: pa.Array, stretches: pa.ListArray
) -> pa.ListArray:
    words = Words(texts)
    span_starts, span_ends = (
        field.to_numpy() for field in stretches.flatten().flatten()
    )
    window_counts = span_ends - span_starts - window + 1
    starts = concat_ranges(span_starts, window_counts)
    offsets = lengths_to_offsets(window_counts)[list_offsets(stretches)]
    hashes = words.hash_runs(
        words.bounds[offsets_to_row_indices(offsets)] + starts, window
    ).view(np.int64)
    return list_array(
        struct_array(content=hashes, start=starts, end=starts + window), offsets
    )
