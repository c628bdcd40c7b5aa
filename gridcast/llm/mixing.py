"""Weighted source interleaving using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled and split into blocks, and the mix is a sequence of slots holding one block each.
Block ``k`` (zero-based) of a source with weight ``w`` is released at slot ``floor(k / w)`` and must be scheduled before
slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After any number of
slots, each source is therefore less than one block away from its target share.

Weights are never rounded. :mod:`gridcast.llm.fair_schedule` computes the schedule from the weights alone, up to the
last block or the end of one period, and blocks are joined to that schedule to get their slots.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.llm.columns import (
    get_sortable_columns,
    unique_column_name,
    with_struct_fields,
)
from gridcast.llm.fair_schedule import compute_deadline, build_schedule
from gridcast.operators.joins import null_safe_join
from gridcast.operators.reshape import from_records
from gridcast.scratch import materialize

Source = str | None

# Collected and broadcast data scales with the number of sources, not with their sizes.
MAX_SOURCES = 10_000


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    *,
    block_size: int = 8,
    slots: int | None = None,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Assign each row a position in the mix, in blocks of ``block_size`` documents. No row is dropped or duplicated.

    Adds ``target_weight``, ``block``, ``release``, ``deadline``, ``slot``, ``position`` (the document order) and
    ``in_mix`` (whether the slot is among the first ``slots``). By default the mix ends at the first slot assigned to
    an exhausted source; in a longer mix, such slots stay empty. Empty slots still have to be scheduled, so a tiny,
    high-precision weight that spreads its source over very many slots is slow.

    Weights are normalised over the sources present in the data and treated as exact decimals.
    A null source is a regular source with the key ``None``. Rows whose source has a zero or missing weight are not in
    the mix and get nulls. Deadline ties are broken by source name. Rows with duplicate or null ids get adjacent
    positions, ordered by their other columns. Empty input gives empty output. Existing columns with the same names as
    the new ones are overwritten; all others pass through regardless of their contents.
    """
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    block_counts = count_blocks(documents, block_size, source)
    source_names = sorted(
        (name for name in block_counts if weights.get(name)),
        key=lambda name: (name is None, name),
    )
    shares = to_integer_shares([weights[name] for name in source_names])
    period = sum(shares)
    sizes = [block_counts[name] for name in source_names]
    max_deadline = max(
        (compute_deadline(size, share, period) for size, share in zip(sizes, shares)),
        default=0,
    )
    if max_deadline * block_size >= 1 << 63:
        raise ValueError(
            "A weight is so small that the positions of its source do not fit into 64 bits."
        )

    spark = documents.sparkSession
    # Schedule one turn past each source's last block to find the slot where it is exhausted.
    turn_counts = [min(size + 1, share) for size, share in zip(sizes, shares)]
    schedule_df = materialize(build_schedule(spark, shares, turn_counts), "timetable")
    source_records = list(
        zip(
            source_names,
            range(len(source_names)),
            (share / period for share in shares),
            turn_counts,
            sizes,
        )
    )
    sources_df = from_records(
        spark,
        source_records,
        "source string, lane long, target_weight double, turns long, size long",
    )

    def assign_slots(df: DataFrame) -> DataFrame:
        # Unweighted rows fall back to their block number as the join key to avoid skewing a single task.
        turn = F.coalesce(F.col("block") % F.col("turns"), "block")
        joined_df = df.withColumn("turn", turn).join(
            schedule_df, ["lane", "turn"], "left"
        )
        period_start = F.expr("block div turns") * min(period, max_deadline)
        return joined_df.withColumns(
            {
                name: period_start + F.col(name)
                for name in ("release", "deadline", "slot")
            }
        )

    if slots is None:
        slots = (
            assign_slots(sources_df.withColumn("block", F.col("size")))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )

    hashed_df = documents.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), doc_id).alias("draw"),
    )
    ranked_df = _rank_within_source(
        null_safe_join(hashed_df, F.broadcast(sources_df), ["source"])
    )
    scheduled_df = assign_slots(
        ranked_df.withColumn("block", F.expr(f"rank div {block_size}"))
    )
    slot = F.col("slot")
    placement = F.struct(
        "target_weight",
        F.when(slot.isNotNull(), F.col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (slot * block_size + F.col("rank") % block_size).alias("position"),
        F.coalesce(slot < slots, F.lit(False)).alias("in_mix"),
    )
    temp_col = unique_column_name(documents, "place")
    return with_struct_fields(
        scheduled_df.select("row.*", placement.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def balance_sources(
    documents: DataFrame,
    *,
    cap: float = 2.0,
    block_size: int = 8,
    source: str = "source",
    **options,
) -> DataFrame:
    """Run :func:`mix_sources` with each source weighted by its size, capped at ``cap`` times the mean size.

    The mix length is the sum of the capped sizes, so dominant sources are downsampled and the rest are used in full.
    """
    block_counts = count_blocks(documents, block_size, source)
    max_blocks = math.ceil(cap * sum(block_counts.values()) / max(len(block_counts), 1))
    weights = {name: min(size, max_blocks) for name, size in block_counts.items()}
    return mix_sources(
        documents,
        weights,
        block_size=block_size,
        slots=sum(weights.values()),
        source=source,
        **options,
    )


def count_blocks(
    documents: DataFrame, block_size: int, source: str = "source"
) -> dict[Source, int]:
    """Return the number of blocks per source. The last block may be partial."""
    row_counts = (
        documents.groupBy(F.col(source).cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"The column {source} has more than {MAX_SOURCES} values; group them before mixing."
        )
    return {name: -(-row_count // block_size) for name, row_count in row_counts}


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to slots per period: the smallest integers with exactly the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def _rank_within_source(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each source (``lane``), ordered by the ``draw`` hash.

    The hashes are uniform, so their leading bits split even the largest source into evenly sized buckets. Each bucket
    is ranked independently, then offset by the row count of the preceding buckets.
    """
    bucket_bits = (4 * settings.compute_task_count(df.sparkSession)).bit_length()
    bucket_id = F.shiftleft(F.coalesce("lane", F.lit(-1)), bucket_bits) + F.shiftright(
        "draw", 64 - bucket_bits
    )
    bucketed_df = df.withColumn("slice", bucket_id)
    offset = F.sum("count").over(Window.partitionBy("lane").orderBy("slice")) - F.col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("lane", "slice")
        .count()
        .select("slice", offset.alias("before"))
    )
    sort_cols = ["draw", *get_sortable_columns(df.schema["row"].dataType, "row.")]
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("slice").orderBy(*sort_cols)
    )
    return bucketed_df.join(offsets_df, "slice").withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )
