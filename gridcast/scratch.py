"""Intermediate tables in the cluster's shared checkpoint folder.

A written table outlives any executor, cuts the lineage of iterative jobs, lets later readers prune
columns, and tells the planner its real size. Every application works in a folder of its own, which it
creates and which goes away with it.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gridcast.filesystem import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="gridcast-")
        Location(spark, root).create_until_exit()
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a folder that nothing has used yet."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``rows`` once, and return them as a scan of a scratch table."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


class Succession:
    """The state of an iterative job. Each version is written in full before the one that it replaces is removed."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        superseded = self._folder
        folder = new_scratch_path(spark, self._label)
        version = _write_and_reload(rows, folder)
        self._folder = folder
        if superseded:
            Location(spark, superseded).remove()
        return version


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job of many steps, whose first argument is a DataFrame, leave nothing on disk but its result.

    Each step's shuffle files go as soon as it has written its table, unless the session says otherwise, so the
    job needs the space of its largest step rather than that of all steps together.
    """

    @wraps(job)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_path(spark, job.__name__.strip("_"))
        with _eager_shuffle_cleanup(spark), scope(spark):
            return _write_and_reload(job(rows, *arguments, **options), folder)

    return run


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for when the partitions and the order of their rows must stay exactly as they are."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Discard the scratch tables made inside the block when it ends, so that a stream does not pile them up."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, folder).remove()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def _get_application_folder(spark: SparkSession) -> str:
    application = spark.sparkContext.applicationId
    with _application_folders_lock:
        if application not in _application_folders:
            folder = (
                f"{get_checkpoint_root(spark).rstrip('/')}/gridcast-{uuid.uuid4().hex}"
            )
            Location(spark, folder).create_until_exit()
            _application_folders[application] = folder
        return _application_folders[application]
