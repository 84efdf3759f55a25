"""File and path utilities for any Hadoop-compatible file system available to Spark."""

import uuid
from math import ceil
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Limit the sample size, since each file size lookup is a request to storage.
_MAX_FILES_TO_MEASURE = 200


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme that Spark resolves."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of `rows`, estimated by sampling if many."""
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: ceil(len(files) / _MAX_FILES_TO_MEASURE)]
    sampled_bytes = sum(
        _get_path_size(rows.sparkSession, unquote(uri)) for uri in sampled_files
    )
    return sampled_bytes * len(files) // len(sampled_files)


def list_entry_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List child names that start with `prefix`, minus the prefix. Empty if `folder` is missing."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    # Fetch the listing from the JVM as one string to avoid a Py4J call per entry on large tables.
    statuses = fs.listStatus(fs_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = hadoop_path(spark, source), hadoop_path(
        spark, target
    )
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    parent_dir, name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, temp_path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a file that fits in memory."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def _get_path_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes, or 0 if missing. The scan decides whether that is an error."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return 0
    return fs.getContentSummary(fs_path).getLength()
