"""Persistent tracking of a run's completed steps, so that a restart can skip them."""

import logging
from collections.abc import Callable

from gridcast.filesystem import Location
from gridcast.warehouse import Warehouse

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track completed steps with one marker file per step.

    Steps must be safe to rerun, because a run can be interrupted before the marker is written.
    """

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.private('runs').folder}/{run_id}"

    def finished(self) -> list[str]:
        return Location(self._spark, self._folder).names()

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run the step unless this run has already completed it."""
        if step in self.finished():
            log.info("Skipping %s, which is already finished", step)
            return
        log.info("Running %s", step)
        action()
        Location(self._spark, f"{self._folder}/{step}").touch()
