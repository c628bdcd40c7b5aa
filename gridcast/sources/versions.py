"""Versioned storage for models and reports, which are published as numbered versions instead of being overwritten."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gridcast.filesystem import Location

_VERSION_PREFIX = "version-"
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionStore:
    """A directory of versions. Each is visible only once marked complete, so readers never see a partial write."""

    spark: SparkSession
    folder: str

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the output path for the next version, and mark it complete if the block exits without an error."""
        path = self._path(max(self._numbers(), default=0) + 1)
        yield path
        Location(self.spark, f"{path}/{_COMPLETE_MARKER}").touch()

    def latest(self) -> str | None:
        """Return the path of the latest complete version, or ``None`` if there is none."""
        paths = (
            self._path(version) for version in sorted(self._numbers(), reverse=True)
        )
        return next(
            (
                path
                for path in paths
                if Location(self.spark, f"{path}/{_COMPLETE_MARKER}").exists()
            ),
            None,
        )

    def _numbers(self) -> list[int]:
        names = Location(self.spark, self.folder).names()
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/{_VERSION_PREFIX}{version:05d}"
