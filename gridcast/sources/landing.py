"""Read raw lap files directly from the landing directory."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SERIES_FOLDER_PATTERN = r".*/series=([0-9]+)/(.*)\z"


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """Read the files under ``<landing_dir>/series=<id>/`` as rows of the ``lap_files`` table.

    The file ID is a hash of the path and modification time. Spark skips zero-byte files.
    """
    files = reader.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup="true"
    )
    return files.filter(F.col("path").rlike(_SERIES_FOLDER_PATTERN)).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.regexp_extract("path", _SERIES_FOLDER_PATTERN, 1)
        .try_cast("bigint")
        .alias("series_id"),
        F.regexp_extract("path", _SERIES_FOLDER_PATTERN, 2).alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("file_text"),
    )
