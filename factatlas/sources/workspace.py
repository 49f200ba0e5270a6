"""Scratch space on shared storage that all executors can access and that survives executor loss.

All data goes into new, randomly named directories, and only those directories are ever deleted.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from factatlas.session import overridden
from factatlas.sources.files import get_fs_and_path
from factatlas.sources.tables import read_back

# Upstream shuffle files are no longer needed once a DataFrame is materialized. Without this
# setting they fill the executors' disks until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)
_app_scratch_dirs: dict[str, str] = {}


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="factatlas-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_dir().name


def _make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


class _ManagedDirectory:
    """A directory created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = _make_unique_path(parent, prefix)
        self._system, self._location = get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_unless_jvm_is_gone(self) -> None:
        with suppress(Py4JError, ConnectionError):
            self.remove()


def _get_current_scratch_dir(spark: SparkSession) -> str:
    """Return the active scope's directory, or else the application's (deleted at process exit)."""
    if scope_path := _active_scope.get():
        return scope_path
    root = get_scratch_root(spark)
    if root not in _app_scratch_dirs:
        app_dir = _ManagedDirectory(
            spark, root, f"factatlas-{spark.sparkContext.applicationId}"
        )
        atexit.register(app_dir.remove_unless_jvm_is_gone)
        _app_scratch_dirs[root] = app_dir.path
    return _app_scratch_dirs[root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active ``scratch_scope``, or else the application's directory."""
    return _make_unique_path(_get_current_scratch_dir(spark), prefix)


def _materialize_under(parent: str, rows: DataFrame) -> DataFrame:
    path = _make_unique_path(parent, "step")
    with overridden(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
    return read_back(rows, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so a downstream join broadcasts the result only if it is small.
    """
    return _materialize_under(_get_current_scratch_dir(rows.sparkSession), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write a ``with`` block's scratch tables to a new directory that is deleted on exit.

    DataFrames built inside the block cannot be used after it exits. To keep a result, pass it to
    the yielded function, which materializes it outside the scope.
    """
    parent = _get_current_scratch_dir(spark)
    scope_dir = _ManagedDirectory(spark, parent, "scope")
    token = _active_scope.set(scope_dir.path)
    try:
        yield lambda df: _materialize_under(parent, df)
    finally:
        _active_scope.reset(token)
        scope_dir.remove()


class IterationCheckpoint:
    """A checkpoint for an iterative computation that retains only the latest state."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_scratch_dir(spark)
        self._folder: _ManagedDirectory | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint, which it may depend on."""
        state_dir = _ManagedDirectory(rows.sparkSession, self._parent, "state")
        state_df = _materialize_under(state_dir.path, rows)
        if self._folder:
            self._folder.remove()
        self._folder = state_dir
        return state_df
