"""From MinHash signatures to classes of near-duplicate texts.

Two texts are linked if they agree in some band of their signatures and their exact similarity reaches the threshold.
The classes are the connected components of all those links, but the pairs of a bucket are never listed:

1. Texts with the same shingles are folded into one.
2. Every member of a bucket is verified against the bucket's least member, which connects nearly all true copies.
3. Where the other members of a bucket still belong to several classes, those are compared in tiles.

So a group of copies costs work in proportion to its size, and no bucket is capped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    GOLDEN_RATIO_64,
    ROW_BYTES,
    binary_array,
    slice_by_size,
    list_array,
    mix64,
    random_bits,
    struct_array,
    row_sums,
)
from gridcast.llm.columns import map_texts, with_struct_fields
from gridcast.llm.components import connected_components
from gridcast.llm.key_tables import materialize_key_table
from gridcast.llm.shingles import Shingles
from gridcast.llm.tiles import compare_in_tiles, iter_tile_pairs
from gridcast.scratch import materialize

_BLOCK_BYTES = 1 << 19
_SHINGLES_AT_ONCE = 1 << 18
_SHINGLES_PER_PAIR = 8
_ROUNDING = 1e-9


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """The number and width of the widest bands that find a pair at ``threshold`` with probability ``recall``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    for width in range(max_hashes, 0, -1):
        bands = next(
            (
                n
                for n in range(1, max_hashes // width + 1)
                if (1 - threshold**width) ** n <= 1 - recall
            ),
            None,
        )
        if bands:
            return bands, width
    needed = math.ceil(math.log(1 - recall, 1 - threshold))
    raise ValueError(
        f"A recall of {recall} at a similarity of {threshold} needs at least {needed} hashes."
    )


@dataclass(frozen=True)
class LSHBanding:
    """A signature and its bands. The methods run in tasks.

    The signature's hashes must agree with the probability Jaccard similarity if ``weighted``, else with the plain one.
    """

    signature: Callable[[Shingles, int], np.ndarray]
    threshold: float
    shingle_words: int
    bands: int
    band_width: int
    weighted: bool = False

    def sketch_texts(self, texts: pa.Array) -> pa.StructArray:
        shingles = Shingles(texts, self.shingle_words)
        hashes = self.bands * self.band_width
        salted = mix64(self.signature(shingles, hashes) + random_bits(hashes))
        buckets = salted.reshape(-1, self.band_width).sum(axis=1).view(np.int64)
        counted = mix64(
            shingles.hashes + shingles.counts.view(np.uint64) * GOLDEN_RATIO_64
        )
        digests = np.stack(
            [row_sums(half, shingles.bounds) for half in (counted, mix64(counted))],
            axis=1,
        )
        rows = np.arange(len(texts) + 1)
        return struct_array(
            n_words=shingles.n_words,
            digest=binary_array(digests.view(np.uint8).ravel(), rows * 16).cast(
                pa.binary()
            ),
            buckets=list_array(buckets, rows * self.bands),
        )

    def verify_pairs(self, left: pa.Array, right: pa.Array) -> pa.Array:
        shingles, numbers = self._shingled(pa.concat_arrays([left, right]))
        return pa.array(self._are_linked(shingles, *np.split(numbers, 2)))

    def link_tiles(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """One link for each merger of two classes. Members of classes that have merged are not compared again."""
        shingles, text = self._shingled(batch["text"])
        label, links = np.array(batch["group"]), []
        for rows, columns, due in iter_tile_pairs(batch, bounds):
            if due.sum() > len(rows) + len(columns):
                due &= (
                    shingles.upper_bounds(text[rows], text[columns], self.weighted)
                    >= self.threshold
                )
            for row, is_due in zip(rows[due.any(axis=1)], due[due.any(axis=1)]):
                others = columns[is_due & (label[columns] != label[row])]
                linked = others[
                    self._are_linked(
                        shingles, np.full(len(others), text[row]), text[others]
                    )
                ]
                if len(linked):
                    joined = np.unique(label[linked])
                    links += [(label[row], other) for other in joined]
                    label[np.isin(label, joined)] = label[row]
        if links:
            yield pa.record_batch(list(np.array(links).T), ["label", "other"])

    def _are_linked(
        self, shingles: Shingles, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        similarity = shingles.probability_jaccard if self.weighted else shingles.jaccard
        linked = np.zeros(len(left), bool)
        for pairs in slice_by_size(
            shingles.sizes[left] + shingles.sizes[right] + _SHINGLES_PER_PAIR,
            _SHINGLES_AT_ONCE,
        ):
            linked[pairs] = (
                similarity(left[pairs], right[pairs]) >= self.threshold - _ROUNDING
            )
        return linked

    def _shingled(self, texts: pa.Array) -> tuple[Shingles, np.ndarray]:
        """The shingles of the distinct texts, and the number of each text among those."""
        coded = texts.dictionary_encode()
        return Shingles(coded.dictionary, self.shingle_words), coded.indices.to_numpy()


def compute_sketches(
    rows: DataFrame, banding: LSHBanding, counted: bool = False
) -> DataFrame:
    """Replace ``text`` by a 128-bit ``digest`` of its shingles, its ``buckets`` and, if ``counted``, ``n_words``.

    Texts without words are left out.
    """
    returns = "n_words long, digest binary, buckets array<long>"
    sketched = with_struct_fields(
        rows, map_texts(banding.sketch_texts, returns, "text")
    )
    worded = sketched.filter(F.col("n_words") >= 1).drop("text")
    return worded if counted else worded.drop("n_words")


def cluster_by_similarity(
    sketches: DataFrame, banding: LSHBanding, texts_of: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``id`` and ``class_id``, the least id of its class, where the two differ.

    ``sketches`` are read twice and need an ``id``. ``texts_of`` returns ``id`` and ``text`` for a table of ids; it is
    asked only for those that collide.
    """
    folded = sketches.groupBy("digest").agg(
        F.min("id"), F.count("*"), F.first("buckets")
    )
    distinct = materialize(folded.toDF("digest", "id", "copies", "buckets"), "distinct")
    originals = distinct.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("original")
    )
    copies = sketches.join(originals, "digest").select("id", "original")

    colliding = _find_bucket_collisions(distinct)
    ids = colliding.select(F.explode(F.array("id", "pivot")).alias("id")).distinct()
    texts = materialize(texts_of(ids), "texts")
    first = connected_components(
        copies.union(_find_pivot_edges(colliding, texts, banding))
    )
    second = connected_components(
        _find_cross_cluster_edges(colliding, texts, first, banding)
    )
    merged = first.join(second.toDF("component", "joint"), "component", "left")
    return merged.select(
        "id", F.coalesce("joint", "component").alias("class_id")
    ).union(second)


def _find_bucket_collisions(distinct: DataFrame) -> DataFrame:
    """The members of shared buckets but for the least, the ``pivot``, and whether they have peers besides it."""
    members = distinct.select("id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("size")
    )
    shared = materialize_key_table(buckets.filter(F.col("size") > 1), "buckets")
    colliding = members.join(shared, "bucket").filter(F.col("id") != F.col("pivot"))
    return materialize_key_table(
        colliding.select(
            "bucket", "id", "pivot", (F.col("size") > 2).alias("has_peers")
        ),
        "colliding",
    )


def _find_pivot_edges(
    colliding: DataFrame, texts: DataFrame, banding: LSHBanding
) -> DataFrame:
    pairs = colliding.select("id", "pivot").distinct()
    paired = pairs.join(texts, "id").join(texts.toDF("pivot", "pivot_text"), "pivot")
    verified = paired.withColumn(
        "linked", map_texts(banding.verify_pairs, "boolean", "text", "pivot_text")
    )
    return verified.filter("linked").select("id", "pivot")


def _find_cross_cluster_edges(
    colliding: DataFrame, texts: DataFrame, classes: DataFrame, banding: LSHBanding
) -> DataFrame:
    weighed = texts.select("id", (F.octet_length("text") + ROW_BYTES).alias("weight"))
    groups = weighed.join(classes, "id", "left").select(
        "id", "weight", F.coalesce("component", "id").alias("group")
    )
    members = colliding.filter("has_peers").select("bucket", "id").join(groups, "id")
    return compare_in_tiles(
        members,
        ["bucket"],
        texts,
        _BLOCK_BYTES,
        banding.link_tiles,
        "label long, other long",
    )
