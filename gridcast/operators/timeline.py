"""Match time intervals to point-in-time samples without joining every interval to every sample."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.groups import GroupOperations, top_n_per_group


@dataclass(frozen=True)
class IntervalSampleMatcher:
    """Matches each interval to the earliest sample within it, falling back to the latest before its start.

    Intervals and samples are unioned and sorted by time, so an interval's only candidates are the previous and next
    samples. Call :meth:`stack`, :meth:`deduplicate` and :meth:`match` in order; the last two share one sort.
    """

    keys: Sequence[str]
    interval_id: str
    start: str
    end: str
    sample_id: str
    sample_time: str

    def stack(self, intervals: DataFrame, samples: DataFrame) -> DataFrame:
        """Union intervals and samples, packing the samples' non-key columns into the ``sample`` struct."""
        sample_struct = F.struct(
            *(name for name in samples.columns if name not in self.keys)
        )
        sample_rows = samples.select(
            *self.keys,
            F.col(self.sample_time).alias("_at"),
            F.lit(True).alias("_is_sample"),
            sample_struct.alias("sample"),
        )
        interval_rows = intervals.withColumns(
            {"_at": F.col(self.start), "_is_sample": F.lit(False)}
        )
        return interval_rows.unionByName(sample_rows, allowMissingColumns=True)

    def deduplicate(self, timeline: DataFrame, group_ops: GroupOperations) -> DataFrame:
        """Drop duplicate intervals and keep the sample with the lowest ID for each timestamp."""
        partitioned = group_ops.gather(timeline, self.keys)
        return group_ops.pin(
            top_n_per_group(
                partitioned, [*self.keys, *self._order], [f"sample.{self.sample_id}"]
            )
        )

    def match(self, timeline: DataFrame, group_ops: GroupOperations) -> DataFrame:
        """Return the intervals with their ``sample`` struct and ``match_kind`` (``within``, ``before`` or ``none``)."""
        with_neighbours = group_ops.neighbours(
            timeline, self.keys, self._order, "sample"
        )
        has_start = F.isnotnull(self.start)
        has_sample_within = has_start & (
            F.col("next_sample")[self.sample_time] <= F.col(self.end)
        )
        has_sample_before = has_start & F.isnotnull("previous_sample")
        match_cols = {
            "match_kind": F.when(has_sample_within, "within")
            .when(has_sample_before, "before")
            .otherwise("none"),
            "sample": F.when(has_sample_within, F.col("next_sample")).when(
                has_sample_before, F.col("previous_sample")
            ),
        }
        intervals = with_neighbours.filter(F.isnotnull(self.interval_id))
        return intervals.withColumns(match_cols).drop(
            "_at", "_is_sample", "previous_sample", "next_sample"
        )

    @property
    def _order(self) -> list[str]:
        # An interval sorts before a sample with the same timestamp, so that sample counts as within it.
        return ["_at", "_is_sample", self.interval_id]
