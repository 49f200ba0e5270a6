"""File utilities for any Hadoop-compatible storage, and input file name resolution."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FILE_NAME_PARTITION_PATTERN = (
    r"/file_name=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/[^/]*$"
)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, since PySpark has no file API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _require_path_absent(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists and will not be overwritten.")


def _commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    _require_path_absent(spark, path)
    fs, target = get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(get_fs_and_path(spark, staging_path)[1], target):
        raise OSError(f"Could not move {staging_path} to {path}.")


@contextmanager
def drafted(spark: SparkSession, directory: str, *names: str) -> Iterator[list[str]]:
    """Yield hidden staging paths, and rename them to ``names`` in ``directory`` on success.

    Raises before the block runs if an output already exists. A failed job can simply be rerun.
    """
    staging_paths = {
        f"{directory}/{name}": f"{directory}/_draft-{uuid.uuid4().hex}"
        for name in names
    }
    for path in staging_paths:
        _require_path_absent(spark, path)
    yield list(staging_paths.values())
    for path, staging_path in staging_paths.items():
        _commit_staged_path(spark, staging_path, path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def _list_statuses(spark: SparkSession, directory: str) -> JavaObject | list:
    """List a directory's file statuses with a glob, which is sorted, unlike a plain listing."""
    fs, pattern = get_fs_and_path(spark, f"{directory}/*")
    return fs.globStatus(pattern) or []


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_statuses(spark, directory)]


def get_last_entry_name(spark: SparkSession, directory: str) -> str | None:
    """Return the last name in ``list_entry_names``, without fetching the others from the JVM."""
    statuses = _list_statuses(spark, directory)
    return statuses[-1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def source_file_name() -> Column:
    """Return the name of the input file each row was read from.

    A file too large for one writer may be stored as part files in a ``file_name=<name>`` directory,
    as written by ``partitionBy("file_name")``. All its part files then resolve to that name.
    """
    path = F.col("_metadata.file_path")
    escaped = F.regexp_extract(path, FILE_NAME_PARTITION_PATTERN, 1)
    # The name is escaped twice, as a partition value and as a URI; "+" is literal in both.
    partition_value = F.url_decode(
        F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%252B")))
    )
    basename = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return F.when(path.rlike(FILE_NAME_PARTITION_PATTERN), partition_value).otherwise(
        basename
    )
