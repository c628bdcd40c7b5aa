"""Batch and streaming readers for the input tables in a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gridcast.filesystem import Location
from gridcast.sources.landing import read_landed_files
from gridcast.sources.schemas import INPUT_SCHEMAS
from gridcast.sources.tables import SHARD

# Supported formats in order of preference, with their reader options. JSON and CSV fail fast on a schema mismatch.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


@dataclass(frozen=True)
class Inputs:
    """An input directory where each table is a file or (partitioned) subdirectory named ``<table>.<format>``.

    The ``lap_files`` table can also be supplied as a landing directory of that name containing the raw files.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        return self._load(self.spark.read, name)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of existing files followed by newly arriving ones."""
        reader = self.spark.readStream
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return self._load(reader, name)

    def _load(self, reader: DataFrameReader | DataStreamReader, name: str) -> DataFrame:
        for file_format, options in _FORMAT_OPTIONS.items():
            path = f"{self.folder}/{name}.{file_format}"
            location = Location(self.spark, path)
            if not location.exists():
                continue
            if isinstance(reader, DataStreamReader) and location.is_file():
                # The streaming file source requires a directory or a glob, so match a single file with a glob.
                path = f"{self.folder}/{{{name}.{file_format}}}"
            return reader.load(path, file_format, INPUT_SCHEMAS[name], **options).drop(
                SHARD
            )
        if (
            name == "lap_files"
            and Location(self.spark, f"{self.folder}/{name}").exists()
        ):
            return read_landed_files(reader, f"{self.folder}/{name}")
        raise FileNotFoundError(
            f"{self.folder} has no table {name} in any of the formats {', '.join(_FORMAT_OPTIONS)}."
        )
