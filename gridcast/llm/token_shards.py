"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

A dataset is a directory of two Parquet tables, so Spark's commit protocol handles failed and retried tasks:

``shards``
    One row per shard: its ``part`` (the task that wrote it), its ``offset`` and ``n_tokens`` within that part,
    the ``doc_ids`` and ``doc_lengths`` of its documents, and the fields of its
    :class:`~gridcast.llm.grammar.Grammar`, packed by :func:`~gridcast.llm.grammar.pack`.
``parts``
    One row per part, with its ``start`` offset in the stream. It is written last and marks the dataset as complete.

Readers return ids as binary, little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.filesystem import Location
from gridcast.llm import grammar
from gridcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    slice_by_size,
    list_array,
    list_offsets,
    text_sizes,
)
from gridcast.llm.columns import SLICE_BYTES
from gridcast.llm.piece_cache import Encoded
from gridcast.llm.word_encoder import WordEncoder
from gridcast.shipping import cache_per_worker

_PACKED_FIELDS = ("left", "right", "lengths", "sequence")
_SHARD_FIELDS = (
    "offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, terminals long, "
    "left binary, right binary, lengths binary, sequence binary"
)
_SHARDS_PER_FILE = 16


def write_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    by_word: bool = False,
    shard_tokens: int = 1 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``eos_id``, and write the ids in ``doc_id`` order.

    ``path`` must not already contain a dataset. Documents are never split: a shard ends with the document that
    brings it to ``shard_tokens``, regardless of its length. ``by_word`` encodes each distinct word once, which is
    much faster but only valid for tokenizers that discard whitespace and never use context across it.

    A null or empty text is encoded as just ``eos_id``. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text. Other columns are ignored, and empty input produces an empty dataset.
    """
    spark = documents.sparkSession
    get_encoder = cache_per_worker(
        spark, TextEncoder, Location(spark, tokenizer_file).read().decode(), by_word
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in _group_into_shards(
            _encode_batches(batches, get_encoder, eos_id), shard_tokens
        ):
            id_lists = shard["ids"].combine_chunks()
            ids = id_lists.flatten().to_numpy()
            compressed = grammar.compress(ids)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": list_array(
                        shard["doc_id"].combine_chunks(), np.array([0, len(shard)])
                    ),
                    "doc_lengths": [np.diff(list_offsets(id_lists))],
                    "terminals": [compressed.terminals],
                    **{
                        name: [grammar.pack(getattr(compressed, name))]
                        for name in _PACKED_FIELDS
                    },
                }
            )
            offset += len(ids)

    input_df = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    sorted_df = input_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_df.mapInArrow(build_shards, _SHARD_FIELDS).withColumn(
        "part", F.spark_partition_id()
    )
    shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    part_sizes.withColumn("start", start).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``."""

    def extract_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_records(batches):
            offsets = lengths_to_offsets(shard["doc_lengths"])
            ids = _unpack_grammar(shard).extract(0, shard["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        ids.view(np.uint8), offsets * ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    shards = _with_start_offsets(_read_shards(spark, path), _read_parts(spark, path))
    return shards.mapInArrow(
        extract_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the tokens at positions ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard.

    Files of non-overlapping parts are skipped, and only the required symbols of each shard are expanded.
    """

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_records(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = _unpack_grammar(shard).extract(local_start, local_stop)
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
            )

    def filter_overlapping(df: DataFrame, size_col: str) -> DataFrame:
        return df.filter(
            F.greatest("start", F.lit(start))
            < F.least(F.col("start") + F.col(size_col), F.lit(stop))
        )

    parts = filter_overlapping(_read_parts(spark, path), "part_tokens")
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = (
        _read_shards(spark, path)
        .filter(F.col("part").between(first_part, last_part))
        .drop("doc_ids", "doc_lengths")
    )
    return filter_overlapping(
        _with_start_offsets(shards, parts), "n_tokens"
    ).mapInArrow(extract_range, "start long, ids binary")


class TextEncoder:
    """Encodes batches of whole texts inside a task, without adding special tokens."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordEncoder(self._tokenizer) if by_word else None

    def encode(self, texts: pa.Array) -> Encoded:
        texts = texts.fill_null("")
        if self._words:
            return self._words.encode(texts)
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        )
        return id_lists.flatten().to_numpy(), list_offsets(id_lists)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], get_encoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(text_sizes(batch["text"]), SLICE_BYTES // 2):
            ids, offsets = get_encoder().encode(batch["text"][chunk])
            ids_with_eos = list_array(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "ids": ids_with_eos}
            )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Regroup encoded documents into shards."""
    pending, remaining_tokens = [], shard_tokens
    for batch in batches:
        while (offsets := list_offsets(batch["ids"]))[-1] >= remaining_tokens:
            split_index = int(np.searchsorted(offsets, remaining_tokens))
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            batch = batch[split_index:]
            pending = []
            remaining_tokens = shard_tokens
        if len(batch):
            pending = [*pending, batch]
            remaining_tokens = remaining_tokens - offsets[-1]
    if pending:
        yield pa.Table.from_batches(pending)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_FIELDS}, part int").parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/parts")


def _with_start_offsets(shards: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each shard's ``start`` offset in the stream. ``parts`` has one row per write task, so it can be broadcast."""
    return shards.join(F.broadcast(parts), "part").withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _unpack_grammar(shard: dict) -> grammar.Grammar:
    return grammar.Grammar(
        shard["terminals"], *(grammar.unpack(shard[name]) for name in _PACKED_FIELDS)
    )
