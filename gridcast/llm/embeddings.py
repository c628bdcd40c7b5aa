"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Vectors that share a bucket are verified in tiles, and each matching pair is counted only in its first shared bucket.
Two optimizations avoid all-pairs comparisons within large duplicate groups. First, identical vectors are deduplicated.
Second, vectors within half the threshold angle of a common pivot form a *clique*: by the triangle inequality they all
match each other, so their edges are counted without comparing them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    slice_by_size,
    list_array,
    list_offsets,
    random_bits,
    find_run_offsets,
)
from gridcast.llm.components import connected_components
from gridcast.llm.key_tables import materialize_key_table
from gridcast.llm.tiles import compare_in_tiles, iter_tile_pairs
from gridcast.operators.components import label_components
from gridcast.operators.joins import null_safe_join
from gridcast.scratch import materialize, self_contained

_BUCKET = ["dimensions", "label", "table", "code"]
_BLOCK_VECTORS = 512
_MIN_WIDTH = 64
_ROTATION_ROUNDS = 3
_VERTICES_PER_HASH = 3
_VALUES_AT_ONCE = 1 << 18
_ROUNDING = 1e-9


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe cross-polytope locality-sensitive hashing for unit vectors.

    Each hash function randomly rotates a vector and selects the nearest cross-polytope vertex (a signed axis). A
    table's hash code concatenates ``hashes`` such values. In each table, a vector probes its own bucket and the next
    most likely ones, ``probes`` in total, and is compared with the other vectors that probe any of them.

    In 64 dimensions, the defaults achieve over 99.9% recall at a cosine similarity of 0.93. Each additional hash
    multiplies the bucket count by 128, which suits larger datasets but requires more tables for the same recall.
    """

    tables: int = 7
    hashes: int = 3
    probes: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.probes <= _VERTICES_PER_HASH**self.hashes:
            raise ValueError(
                f"{self.hashes} hashes allow from 1 to {_VERTICES_PER_HASH**self.hashes} probes."
            )

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return hash codes with shape ``(vectors, tables, probes)``. Probe 0 is the most likely bucket."""
        width = max(_MIN_WIDTH, 1 << (unit_vectors.shape[1] - 1).bit_length())
        chunks = slice_by_size(
            np.full(len(unit_vectors), width * self.tables * self.hashes),
            _VALUES_AT_ONCE,
        )
        return np.concatenate(
            [
                self._likeliest(self._rotated(unit_vectors[chunk], width))
                for chunk in chunks
            ]
        )

    def _rotated(self, unit_vectors: np.ndarray, width: int) -> np.ndarray:
        """Approximate dense random rotations with a few rounds of random sign flips and Hadamard transforms."""
        shape = (width, self.hashes, self.tables)
        values = np.zeros((*shape, len(unit_vectors)), np.float32)
        values[: unit_vectors.shape[1]] = unit_vectors.T[:, None, None, :]
        sign_bits = random_bits(
            _ROTATION_ROUNDS * np.prod(shape), self.seed
        ) >> np.uint64(63)
        for signs in (1 - 2 * sign_bits.astype(np.float32)).reshape(-1, *shape, 1):
            values = hadamard_transform(values * signs)
        return np.ascontiguousarray(values.transpose(1, 3, 2, 0))

    def _likeliest(self, rotations: np.ndarray) -> np.ndarray:
        """Return the ``probes`` lowest-cost hash codes for each vector and table.

        A code's cost is the sum of squared gaps between each hash's largest absolute coordinate and the selected one.
        """
        _, n_vectors, n_tables, width = rotations.shape
        codes = np.zeros((n_vectors, n_tables, 1), np.int64)
        costs = np.zeros((n_vectors, n_tables, 1))
        for rotated in rotations:
            axes = np.argsort(-np.abs(rotated), kind="stable")[..., :_VERTICES_PER_HASH]
            coords = np.take_along_axis(rotated, axes, -1)
            vertices = 2 * axes + (coords < 0)
            gaps = np.abs(coords[..., :1]) - np.abs(coords)
            codes = (
                codes[..., None] * (2 * width + 1) + vertices[..., None, :]
            ).reshape(n_vectors, n_tables, -1)
            costs = (costs[..., None] + gaps[..., None, :] ** 2).reshape(
                n_vectors, n_tables, -1
            )
            best_idx = np.argsort(costs, kind="stable")[..., : self.probes]
            codes = np.take_along_axis(codes, best_idx, -1)
            costs = np.take_along_axis(costs, best_idx, -1)
        return codes


def find_near_duplicates(
    df: DataFrame,
    threshold: float = 0.93,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Match vectors that share a label and an LSH bucket and whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. With ``label=None``, vectors are compared regardless of label.

    Returns one row per input row with its integer id, ``n_links`` (the number of other vectors it matches directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its own id).

    A row never matches if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. A row with a null id has a null component and is kept. Vectors of different dimensions never
    match. Rows with the same id are deduplicated to the maximum valid (label, vector) and all get the same result.
    Empty input produces empty output, and other columns are ignored.
    """
    label_expr = F.lit("") if label is None else F.col(label).cast("string")
    vectors_df = df.select(F.col(vec_id).cast("long"), label_expr, embedding).toDF(
        "id", "label", "vector"
    )
    clustered_df = vectors_df.select("id").join(
        _linked(vectors_df, threshold, hashing), "id", "left"
    )
    return clustered_df.select(
        F.col("id").alias(vec_id),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    shape = values.shape
    for level in range(shape[0].bit_length() - 1):
        low, high = values.reshape(1 << level, 2, -1).transpose(1, 0, 2)
        values = np.stack([low + high, low - high], axis=1)
    return values.reshape(shape)


@self_contained
def _linked(rows: DataFrame, threshold: float, hashing: CrossPolytopeLSH) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component`` for the rows that are valid for matching."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = rows.dropna().filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    )
    valid_df = (
        valid_df.groupBy("id")
        .agg(F.max(F.struct("label", "vector")).alias("row"))
        .select("id", "row.*")
    )
    distinct_df = valid_df.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("codes", _hash_codes(hashing, "vector")), "distinct"
    )

    collisions_df = _find_bucket_collisions(distinct_df, hashing.probes)
    candidates_df = _assign_cliques(
        collisions_df, distinct_df.select("id", "copies", "vector"), threshold
    )
    members_df = collisions_df.drop("pivot").join(
        candidates_df.select("id", "group", F.lit(1).alias("weight")), "id"
    )
    compare = partial(_link_tiles, threshold, hashing)
    schema = "id long, other long, links long"
    matches_df = materialize(
        compare_in_tiles(
            members_df,
            _BUCKET,
            candidates_df.drop("group"),
            _BLOCK_VECTORS,
            compare,
            schema,
        )
    )

    components_df = connected_components(
        matches_df.select("id", "other").union(candidates_df.select("id", "group"))
    )
    cliques_df = null_safe_join(
        candidates_df,
        candidates_df.groupBy("group").agg(F.sum("copies").alias("size")),
        ["group"],
    )
    edge_counts_df = matches_df.select("id", "links").union(
        cliques_df.select("id", F.col("size") - F.col("copies"))
    )
    id_mapping_df = valid_df.withColumnRenamed("id", "own_id").join(
        distinct_df, ["label", "vector"]
    )
    return (
        null_safe_join(
            id_mapping_df,
            edge_counts_df.groupBy("id").agg(F.sum("links").alias("links")),
            ["id"],
        )
        .join(components_df, "id", "left")
        .select(
            "own_id",
            F.zeroifnull("links") + F.col("copies") - 1,
            F.coalesce("component", "id"),
        )
        .toDF("id", "n_links", "component")
    )


def _find_bucket_collisions(distinct_df: DataFrame, probes: int) -> DataFrame:
    """Return the members of shared buckets with a pseudo-random ``pivot`` per bucket, without shuffling vectors."""
    entries_df = distinct_df.select(
        "id", "label", F.size("vector").alias("dimensions"), F.posexplode("codes")
    )
    entries_df = entries_df.selectExpr(
        "id", "dimensions", "label", f"pos div {probes} AS table", "col AS code"
    )
    buckets_df = entries_df.groupBy(_BUCKET).agg(
        _min_by_hash("id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets_df = materialize_key_table(
        buckets_df.filter(F.col("size") > 1).drop("size"), "buckets"
    )
    return materialize_key_table(
        entries_df.join(shared_buckets_df, _BUCKET), "colliding"
    )


def _assign_cliques(
    collisions_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Assign each colliding vector a ``group``: a pivot sampled from its buckets if close enough, else its own id."""
    pivots_df = collisions_df.groupBy("id").agg(_min_by_hash("pivot").alias("pivot"))
    pairs_df = vectors_df.join(pivots_df, "id").join(
        vectors_df.select("id", "vector").toDF("pivot", "centre"), "pivot"
    )
    in_clique = (
        _cosine_similarity("vector", "centre")
        >= math.sqrt((1 + threshold) / 2) + _ROUNDING
    )
    group = F.when(in_clique, F.col("pivot")).otherwise(F.col("id"))
    return materialize(
        pairs_df.select(*vectors_df.columns, group.alias("group")), "candidates"
    )


def _min_by_hash(ids: str) -> Column:
    """Select the id with the minimum hash. Unlike the minimum id, it most likely belongs to the largest group."""
    return F.min_by(ids, F.xxhash64(ids))


def _hash_codes(hashing: CrossPolytopeLSH, column: str) -> Column:
    @F.arrow_udf("array<long>")
    def hash_codes_udf(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), hashing.tables, hashing.probes), np.int64)
        for mask in _masks_by_dimension(vectors):
            codes[mask] = hashing.codes(_unit_vectors(vectors.filter(mask)))
        return list_array(
            codes.ravel(), np.arange(len(vectors) + 1) * hashing.tables * hashing.probes
        )

    return hash_codes_udf(column)


def _cosine_similarity(*columns: str) -> Column:
    @F.arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.zeros(len(left))
        for mask in _masks_by_dimension(left):
            similarities[mask] = (
                _unit_vectors(left.filter(mask)) * _unit_vectors(right.filter(mask))
            ).sum(axis=1)
        return pa.array(similarities)

    return cosine_udf(*columns)


def _masks_by_dimension(vectors: pa.ListArray) -> list[np.ndarray]:
    lengths = np.diff(list_offsets(vectors))
    return [lengths == length for length in np.unique(lengths)]


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_tiles(
    threshold: float,
    hashing: CrossPolytopeLSH,
    batch: pa.RecordBatch,
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit each matched vector's edge count within its tile and a representative id of its local component."""
    run_offsets = find_run_offsets(np.asarray(batch["dimensions"]))
    for start, stop in zip(run_offsets, run_offsets[1:]):
        members = batch[start:stop]
        unit_vectors = _unit_vectors(members["vector"])
        ids = np.asarray(members["id"])
        copies = np.asarray(members["copies"])
        pairs = []
        for rows, columns, pair_mask in iter_tile_pairs(
            members, bounds[(start <= bounds) & (bounds <= stop)] - start
        ):
            row_idx, column_idx = np.nonzero(
                pair_mask & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
            )
            pairs.append([rows[row_idx], columns[column_idx]])
        pairs = np.concatenate(pairs, axis=1)
        if pairs.size:
            left, right = _filter_first_collisions(
                hashing.codes(unit_vectors), members, pairs
            )
            degrees = np.bincount(
                np.append(left, right), copies[np.append(right, left)], len(ids)
            ).astype(np.int64)
            result = {
                "id": ids,
                "other": ids[label_components(len(ids), left, right)],
                "links": degrees,
            }
            yield pa.record_batch(result).filter(degrees > 0)


def _filter_first_collisions(
    codes: np.ndarray, members: pa.RecordBatch, pairs: np.ndarray
) -> np.ndarray:
    """Drop pairs that also collide in an earlier table, or in a bucket with a smaller code in the current table."""
    table = np.asarray(members["table"])[:, None]
    code = np.asarray(members["code"])[:, None]
    for table_idx, probe_codes in enumerate(codes.transpose(1, 0, 2)):
        is_earlier = (table_idx < table) | (table_idx == table) & (probe_codes < code)
        is_shared = (
            probe_codes[pairs[0], :, None] == probe_codes[pairs[1], None, :]
        ).any(axis=2)
        pairs = pairs[:, ~(is_shared & is_earlier[pairs[0]]).any(axis=1)]
    return pairs
