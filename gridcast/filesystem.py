"""Basic file operations on any Hadoop-compatible filesystem: local disk, HDFS or an object store."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, addressed by the same path or URI that Spark's readers and writers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        )

    def read(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Create or overwrite the file with ``content``. Intended for small files."""
        stream = self._storage.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file. It has no content, so a crash cannot leave a partial write."""
        self._storage.createNewFile(self._path)

    def remove(self) -> None:
        self._storage.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create this directory and register it for deletion on application exit."""
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)
