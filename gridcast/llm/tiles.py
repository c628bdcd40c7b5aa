"""Pairwise comparison within hash buckets of any size, in bounded tasks and without materializing the pairs.

Members of the same group do not need to be compared, so single-group buckets are skipped. In other buckets, members
outside the largest group by weight are *leaders*, and only they must be compared with all other members. Leaders are
hash-partitioned into row blocks and all members into column blocks. A tile pairs one row block with one column block,
so each (leader row, member column) pair appears in exactly one tile. Most buckets fit in a single tile.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.llm.arrays import slice_by_size, row_sums, find_run_offsets
from gridcast.llm.key_tables import materialize_key_table
from gridcast.operators.joins import null_safe_join

Compare = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def compare_in_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    payloads: DataFrame,
    block_weight: int,
    compare: Compare,
    schema: str,
) -> DataFrame:
    """Call ``compare`` with each batch of complete tiles and the offsets of those tiles.

    ``members`` must have ``bucket_cols``, ``id``, ``group`` and ``weight``. Each block has a total weight of roughly
    ``block_weight``. ``payloads`` is joined on ``id`` only to members that are assigned to a tile.
    """
    members = _with_leader_flag(
        materialize_key_table(members, "members"), bucket_cols
    ).join(payloads, "id")
    num_row_blocks = F.ceil(F.col("leading_weight") / block_weight)
    num_column_blocks = F.ceil(F.col("total_weight") / block_weight)
    row_block = F.when(F.col("lead"), F.pmod(F.xxhash64("id"), num_row_blocks))
    column_block = F.pmod(F.xxhash64("id"), num_column_blocks)
    tiled_df = members.withColumn(
        "tile_row", F.explode(F.sequence(F.lit(0), num_row_blocks - 1))
    )
    tiled_df = tiled_df.withColumn("is_row", F.col("tile_row").eqNullSafe(row_block))
    column_blocks = F.when(
        F.col("is_row"), F.sequence(F.lit(0), num_column_blocks - 1)
    ).otherwise(F.array(column_block))
    tiled_df = tiled_df.withColumn("tile_column", F.explode(column_blocks))
    tiled_df = tiled_df.withColumn(
        "is_column", F.col("tile_column") == column_block
    ).drop("leading_weight", "total_weight")
    tile_keys = [*bucket_cols, "tile_row", "tile_column"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_tiles(batches, tile_keys):
            for chunk in slice_by_size(
                row_sums(batch["weight"].to_numpy().astype(np.int64), offsets),
                2 * block_weight,
            ):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                yield from compare(
                    batch[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )

    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent size-based coalescing.
    partitioned_df = tiled_df.repartition(
        settings.compute_task_count(members.sparkSession), *tile_keys
    )
    return partitioned_df.sortWithinPartitions(*tile_keys).mapInArrow(
        compare_partition, schema
    )


def iter_tile_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row and column indices into the batch, and a mask of the pairs to compare.

    Across all tiles of a bucket, each pair of members from different groups is selected exactly once.
    """
    is_row, is_column, is_leader, ids, groups = (
        np.asarray(batch[name])
        for name in ("is_row", "is_column", "lead", "id", "group")
    )
    for start, stop in zip(offsets, offsets[1:]):
        rows = start + np.flatnonzero(is_row[start:stop])
        columns = start + np.flatnonzero(is_column[start:stop])
        is_canonical_pair = ~is_leader[columns] | (ids[rows, None] < ids[columns])
        yield rows, columns, is_canonical_pair & (groups[rows, None] != groups[columns])


def _with_leader_flag(members: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    group_weights = members.groupBy(*bucket_cols, "group").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = group_weights.groupBy(*bucket_cols).agg(
        F.max(F.struct("weight", "group"))["group"].alias("heaviest"),
        (F.sum("weight") - F.max("weight")).alias("leading_weight"),
        F.sum("weight").alias("total_weight"),
    )
    multi_group_df = null_safe_join(
        members, bucket_stats.filter(F.col("leading_weight") > 0), bucket_cols, "inner"
    )
    return multi_group_df.withColumn("lead", F.col("group") != F.col("heaviest")).drop(
        "heaviest"
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with the offsets of complete tiles, buffering the last tile in case it spans the next batch."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_run_offsets(*(np.asarray(batch[key]) for key in tile_keys))[:-1]
        yield batch, offsets
        pending = batch[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
