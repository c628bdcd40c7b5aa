"""Partitioned Parquet tables with append, overwrite and merge support."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast import settings
from gridcast.concurrency import run_concurrently
from gridcast.filesystem import Location
from gridcast.operators.groups import build_pushdown_filter
from gridcast.operators.joins import semi_join, anti_join
from gridcast.racing import SESSION_KEY
from gridcast.scratch import materialize

SHARD = "shard"

# Shards per series and season for tables that are sharded by weekend: roughly one per weekend.
WEEKEND_SHARDS = 16

_SHARD_COUNT_MARKER = "_series-shards-"
_PENDING = "_pending"
# Maximum number of keys to push down as a scan filter. Beyond this, few files would be skipped anyway.
_MAX_LISTED_KEYS = 256


def materialize_distinct_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the distinct keys, materialized so Spark has accurate size statistics when joining to a large table."""
    return materialize(df.select(*key_cols).distinct(), "units")


class _PendingOverwrite(NamedTuple):
    """Write-ahead record used to recover from an interrupted overwrite."""

    folders: list[str]
    old_files: list[str]
    shards: int
    wrote_nothing: bool = False

    def took_effect(self, current_files: list[str]) -> bool:
        return self.wrote_nothing or current_files != self.old_files


class StoredTable:
    """A plain Parquet table, readable by any engine, partitioned by season and by a hash of the series.

    If ``weekend`` names the column that identifies a row's weekend, each series is also sharded by weekend.
    Files are sorted by session. A merge reads and rewrites only the affected partitions. It operates on units:
    groups of rows that share the same ``key_cols`` values, such as a session, a standings round or a whole series.

    Rewrites use Spark's dynamic partition overwrite: new files are staged and replace the old ones only after
    all tasks succeed, so a failed job leaves the existing rows intact.
    Partitions that receive no new rows must be cleared afterwards, so the old files are first listed in a write-ahead
    record. If the job stops in between, :meth:`read` skips the stale files and the next write completes the cleanup.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, weekend: str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._weekend = weekend
        self.columns = self._schema.fieldNames()
        source_cols = {"season": "season", SHARD: "series_id"}
        self._partition_by = [
            name
            for name, source_col in source_cols.items()
            if source_col in self.columns
        ]

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        if pending := self._pending():
            superseded = self._superseded(pending, self._files(pending.folders))
            return self._scan(
                [
                    folder
                    for folder in self._folders_below([self.path])
                    if folder not in superseded
                ]
            )
        return self._scan(self._existing([self.path]))

    def read_units(self, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows matching ``keys_df``, scanning only their partitions. Intended for the table's writer."""
        df = self._scan(self._existing(self._folders_of(keys_df.select(*key_cols))))
        key_rows = keys_df.select(*key_cols).take(_MAX_LISTED_KEYS + 1)
        if len(key_rows) <= _MAX_LISTED_KEYS:
            for key_col in key_cols:
                df = df.filter(build_pushdown_filter(key_rows, key_col))
        elif self._are_few(keys_df):
            keys_df = F.broadcast(keys_df)
        return semi_join(df, keys_df, key_cols)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(self._packed(df, self._open()), "append")

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table yet, which makes the call idempotent."""
        folders = self._existing(self._folders_of(df))
        self.append(
            anti_join(df, self._scan(folders).select(*key_cols).distinct(), key_cols)
            if folders
            else df
        )

    def replace(
        self, df: DataFrame, *, season: int | None = None, keep_if_empty: bool = False
    ) -> None:
        """Overwrite the whole table, or one season, with ``df``. With ``keep_if_empty``, empty input is a no-op.

        A full overwrite adopts the configured shard count if it has increased.
        """
        if season is None:
            folder = self.path
            num_shards = max(self._open(), settings.table_shard_count(self.spark))
        else:
            folder = f"{self.path}/season={season}"
            num_shards = self._open()
            df = df.filter(F.col("season") == season)
        self._overwrite(
            [folder], self._packed(df, num_shards), num_shards, keep_if_empty
        )

    def compact(self) -> None:
        """Compact the small files produced by appends into fewer, larger files."""
        self.replace(self.read(), keep_if_empty=True)

    def replace_units(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        keys_df: DataFrame,
        *,
        repack: bool = True,
    ) -> None:
        """Replace all rows matching ``keys_df`` with ``df``. Keys with no new rows are deleted.

        With ``repack``, the unchanged rows of the affected partitions are compacted together with the new rows, so
        frequent small merges do not fragment the table. Otherwise they are copied file by file without a shuffle,
        unless there are too many replaced keys to broadcast.
        """
        folders = self._folders_of(keys_df.select(*key_cols))
        num_shards = self._open()
        df = df.select(*self.columns)
        output = self._packed(df, num_shards)
        if existing_folders := self._existing(folders):
            target = self._scan(existing_folders)
            replaced_keys = (
                None if repack else self._few_replaced(target, keys_df, key_cols)
            )
            if replaced_keys is None:
                # Rebalance after the join shuffles by key, or every task writes a file to every partition.
                output = self._packed(
                    df.union(anti_join(target, keys_df, key_cols)), num_shards
                )
            else:
                output = output.union(
                    self._sharded(
                        anti_join(target, F.broadcast(replaced_keys), key_cols),
                        num_shards,
                    )
                )
        self._overwrite(folders, output, num_shards)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Replace all rows for each key in ``df``, leave other keys unchanged, and return the upserted keys."""
        df = materialize(df, "incoming")
        keys_df = materialize_distinct_keys(df, key_cols)
        self.replace_units(df, key_cols, keys_df, repack=False)
        return keys_df

    def merge(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        keys_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``combine`` to the existing and new rows for ``keys_df``, then write back and return the result."""
        unioned = self.read_units(keys_df, key_cols).unionByName(
            df, allowMissingColumns=True
        )
        merged = materialize(combine(unioned), "merged")
        self.replace_units(merged, key_cols, keys_df)
        return merged

    def _few_replaced(
        self, target: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame | None:
        """Return a broadcastable key set covering all rows to replace, or ``None`` if too many keys match.

        New keys replace nothing, so a large key set is narrowed to the existing keys by scanning the key columns.
        """
        if self._are_few(keys_df):
            return keys_df
        replaced_keys = materialize(
            semi_join(target.select(*key_cols).distinct(), keys_df, key_cols), "units"
        )
        return replaced_keys if self._are_few(replaced_keys) else None

    def _are_few(self, keys_df: DataFrame) -> bool:
        return keys_df.count() <= settings.max_broadcast_keys(self.spark)

    def _overwrite(
        self,
        folders: list[str],
        sharded: DataFrame,
        num_shards: int,
        keep_if_empty: bool = False,
    ) -> None:
        """Overwrite the partitions under ``folders``. Every input row must belong to one of those partitions."""
        pending = _PendingOverwrite(folders, self._files(folders), num_shards)
        if not pending.old_files and num_shards == self._shard_count():
            self._write(sharded, "overwrite")
            return
        self._note(pending)
        self._write(sharded, "overwrite")
        files = self._files(folders)
        if not keep_if_empty and not pending.took_effect(files):
            self._note(pending := pending._replace(wrote_nothing=True))
        self._finish(pending, files)

    def _finish(self, pending: _PendingOverwrite, files: list[str]) -> None:
        """Finalize the overwrite if it was committed, and clear the write-ahead record either way."""
        if pending.took_effect(files):
            self._record_shard_count(pending.shards)
            run_concurrently(
                self.spark,
                *(
                    partial(self._empty, folder)
                    for folder in self._superseded(pending, files)
                ),
            )
        self._note(None)

    def _superseded(self, pending: _PendingOverwrite, files: list[str]) -> set[str]:
        """Return the partitions that still contain stale files after a committed overwrite."""
        stale_files = (
            set(pending.old_files) & set(files) if pending.took_effect(files) else ()
        )
        return {
            "/".join((self.path, *file.split("/")[-1 - len(self._partition_by) : -1]))
            for file in stale_files
        }

    def _empty(self, folder: str) -> None:
        """Truncate a partition. A partitioned write of an empty DataFrame produces no data files."""
        writer = self._scan([]).write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy=self.columns[0])

    def _pending(self) -> _PendingOverwrite | None:
        """Read the write-ahead record. A partial record is ignored, as no data files change while it is written."""
        pending_file = Location(self.spark, f"{self.path}/{_PENDING}")
        try:
            fields = json.loads(pending_file.read()) if pending_file.exists() else None
        except ValueError:
            return None
        return fields and _PendingOverwrite(*fields)

    def _note(self, pending: _PendingOverwrite | None) -> None:
        Location(self.spark, f"{self.path}/{_PENDING}").write(
            json.dumps(pending).encode()
        )

    def _write(self, sharded: DataFrame, mode: str) -> None:
        sort_cols = dict.fromkeys(
            [
                *self._partition_by,
                *(name for name in SESSION_KEY if name in self.columns),
            ]
        )
        writer = sharded.sortWithinPartitions(*sort_cols).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode=mode, partitionBy=self._partition_by)

    def _sharded(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Conform ``df`` to the table schema and add the shard column."""
        return self._with_shard(df.select(*self.columns).to(self._schema), num_shards)

    def _packed(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Shard and rebalance ``df`` to write few, large files per partition and split big partitions across tasks."""
        return self._sharded(df, num_shards).hint("rebalance", *self._partition_by)

    def _with_shard(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Add the shard column. Keys with a series but no weekend are exploded to one row per shard of that series."""
        if "series_id" not in df.columns:
            return df
        series_id = F.col("series_id").cast("bigint")
        shard = F.pmod(F.xxhash64(series_id), F.lit(num_shards)).cast("int")
        if self._weekend in df.columns:
            shard = shard * WEEKEND_SHARDS + F.pmod(
                F.hash(series_id, self._weekend), F.lit(WEEKEND_SHARDS)
            )
        elif self._weekend:
            shard = F.explode(
                F.sequence(shard * WEEKEND_SHARDS, (shard + 1) * WEEKEND_SHARDS - 1)
            )
        return df.withColumn(SHARD, shard)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*folders).select(*self.columns)

    def _files(self, folders: list[str]) -> list[str]:
        return sorted(self._scan(self._existing(folders)).inputFiles())

    def _existing(self, folders: list[str]) -> list[str]:
        return [folder for folder in folders if Location(self.spark, folder).exists()]

    def _folders_of(self, keys_df: DataFrame) -> list[str]:
        """Return the partition paths that may contain the given keys, at most one per season and shard."""
        if not self._shard_count():
            return []
        keys_df = self._with_shard(keys_df, self._open())
        cols = [name for name in self._partition_by if name in keys_df.columns]
        partitions = [
            "/".join(map("{}={}".format, cols, row))
            for row in keys_df.select(*cols).distinct().collect()
        ]
        scan_all_seasons = "season" in self._partition_by and "season" not in cols
        parents = (
            self._children([self.path], "season") if scan_all_seasons else [self.path]
        )
        return [
            f"{parent}/{partition}" for parent in parents for partition in partitions
        ]

    def _folders_below(self, folders: list[str]) -> list[str]:
        for partition_col in self._partition_by:
            folders = self._children(folders, partition_col)
        return folders

    def _children(self, folders: list[str], partition_col: str) -> list[str]:
        children = (
            (folder, child)
            for folder in folders
            for child in Location(self.spark, folder).names()
        )
        return [
            f"{folder}/{child}"
            for folder, child in children
            if child.startswith(f"{partition_col}=")
        ]

    def _open(self) -> int:
        """Create or recover the table so that it is ready for writing, and return its series shard count."""
        if not self._shard_count():
            if Location(self.spark, self.path).names():
                raise FileExistsError(
                    f"{self.path} holds files that were not written as this table."
                )
            self._record_shard_count(settings.table_shard_count(self.spark))
        if pending := self._pending():
            self._finish(pending, self._files(pending.folders))
        return self._shard_count()

    def _shard_count(self) -> int:
        """Return the highest recorded shard count, or 0 if the table has not been created."""
        markers = [
            name
            for name in Location(self.spark, self.path).names()
            if name.startswith(_SHARD_COUNT_MARKER)
        ]
        return max(
            (int(name.removeprefix(_SHARD_COUNT_MARKER)) for name in markers), default=0
        )

    def _record_shard_count(self, num_shards: int) -> None:
        Location(self.spark, f"{self.path}/{_SHARD_COUNT_MARKER}{num_shards}").touch()
