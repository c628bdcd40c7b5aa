"""Earliest-deadline-first (EDF) scheduling with integer weights, computed in parallel over slot ranges.

To start mid-schedule, a task must know which blocks are released but still pending at that point. The number of
pending blocks before a slot, the *backlog*, depends only on the weights. A block's *slack* is the minimum backlog
since its release: at most that many of the blocks released up to then can still be pending, and they are the ones
with the latest deadlines. A first pass computes the slack in each range, and a second schedules each range from its
exact initial state. The result matches a sequential run from slot 0, regardless of how the slots are partitioned.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcast import settings

_COLUMNS = ["lane", "turn", "release", "deadline", "slot"]
_SLOTS_PER_BATCH = 1 << 14


def build_schedule(
    spark: SparkSession, weights: Sequence[int], block_counts: Sequence[int]
) -> DataFrame:
    """Schedule the first ``block_counts[lane]`` blocks of each lane.

    Returns the columns ``lane``, ``turn``, ``release``, ``deadline`` and ``slot``.
    """
    period = sum(weights)
    num_slots = max(
        (
            compute_deadline(count - 1, weight, period)
            for count, weight in zip(block_counts, weights)
        ),
        default=0,
    )
    num_tasks = max(
        1, min(settings.compute_task_count(spark), -(-num_slots // _SLOTS_PER_BATCH))
    )
    slot_ranges = [
        range(num_slots * task_id // num_tasks, num_slots * (task_id + 1) // num_tasks)
        for task_id in range(num_tasks)
    ]
    initial_slack = _slack_at_range_starts(spark, weights, slot_ranges)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in _ids(batches):
            scheduled_blocks = run(
                weights, slot_ranges[task_id], initial_slack[task_id].tolist()
            )
            requested_blocks = (
                block for block in scheduled_blocks if block[1] < block_counts[block[0]]
            )
            while blocks := list(islice(requested_blocks, _SLOTS_PER_BATCH)):
                yield pa.record_batch(list(np.array(blocks, np.int64).T), _COLUMNS)

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        schedule_partition, ", ".join(f"{name} long" for name in _COLUMNS)
    )


def compute_deadline(turn: int, weight: int, period: int) -> int:
    return -(-(turn + 1) * period // weight)


def run(
    weights: Sequence[int], slots: range, slack: Sequence[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield one schedule row per slot, given the slack of each lane's last block released before ``slots``."""
    period = sum(weights)
    next_turns = _count_scheduled_before(weights, slots.start, slack)
    release_queue = sorted(
        (next_turns[lane] * period // weight, lane)
        for lane, weight in enumerate(weights)
    )
    ready_queue = []
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            release, lane = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (
                    compute_deadline(next_turns[lane], weights[lane], period),
                    lane,
                    release,
                ),
            )
        deadline, lane, release = heapq.heappop(ready_queue)
        yield lane, next_turns[lane], release, deadline, slot
        next_turns[lane] += 1
        heapq.heappush(
            release_queue, (next_turns[lane] * period // weights[lane], lane)
        )


def _count_scheduled_before(
    weights: Sequence[int], slot: int, slack: Sequence[int]
) -> list[int]:
    """Return the number of blocks scheduled before ``slot`` for each lane."""
    period = sum(weights)
    releases = _last_releases(weights, slot)
    scheduled_counts = [slot * weight // period for weight in weights]
    pending = []
    unresolved_lanes = (
        lane for lane, weight in enumerate(weights) if slot * weight % period
    )
    for lane in sorted(unresolved_lanes, key=releases.__getitem__):
        heapq.heappush(
            pending,
            (compute_deadline(scheduled_counts[lane], weights[lane], period), lane),
        )
        if len(pending) > slack[lane]:
            scheduled_counts[heapq.heappop(pending)[1]] += 1
    return scheduled_counts


def _slack_at_range_starts(
    spark: SparkSession, weights: Sequence[int], slot_ranges: Sequence[range]
) -> np.ndarray:
    """Return, for each range and lane, the slack of the last block released before the range."""

    def compute_partition_slack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in _ids(batches):
            yield pa.record_batch(
                {
                    "task": [task_id],
                    "rooms": [_min_slack_in_range(weights, slot_ranges[task_id])],
                }
            )

    initial_slack = np.zeros((len(slot_ranges), len(weights)), np.int32)
    if num_tasks := len(slot_ranges) - 1:
        slack_df = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            compute_partition_slack, "task long, rooms array<long>"
        )
        for task_id, slack in sorted(slack_df.collect()):
            released_before_range = (
                np.array(_last_releases(weights, slot_ranges[task_id].stop))
                < slot_ranges[task_id].start
            )
            initial_slack[task_id + 1] = np.where(
                released_before_range, np.minimum(initial_slack[task_id], slack), slack
            )
    return initial_slack


def _min_slack_in_range(weights: Sequence[int], slots: range) -> np.ndarray:
    """Return, for each lane, the minimum backlog after any of ``slots`` since the lane's last release."""
    period = sum(weights)
    slack = np.full(len(weights), len(weights), np.int64)
    for start in slots[::_SLOTS_PER_BATCH]:
        end = min(start + _SLOTS_PER_BATCH, slots.stop)
        turns_by_lane = [
            range(-(-start * weight // period), -(-end * weight // period))
            for weight in weights
        ]
        releases = [
            turn * period // weight - start
            for turns, weight in zip(turns_by_lane, weights)
            for turn in turns
        ]
        arrivals = np.bincount(np.array(releases, np.int64), minlength=end - start)
        backlog = (
            sum(turns.start for turns in turns_by_lane)
            - start
            + np.cumsum(arrivals - 1)
        )
        suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
        last_releases = np.array(_last_releases(weights, end)) - start
        slack = np.where(
            last_releases < 0,
            np.minimum(slack, suffix_min[0]),
            suffix_min[np.maximum(last_releases, 0)],
        )
    return slack


def _last_releases(weights: Sequence[int], slot: int) -> list[int]:
    period = sum(weights)
    return [(slot * weight - 1) // period * period // weight for weight in weights]


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (task_id for batch in batches for task_id in batch["id"].to_pylist())
