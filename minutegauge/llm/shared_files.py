"""Streaming binary file I/O on a shared file system, for use within Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from minutegauge.sources.files import list_entry_names, hadoop_path, qualify_path


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder`, which must be absent or empty, and return its full URI for executors."""
    if list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return qualify_path(spark, folder)


def open_file(address: str) -> pa.NativeFile:
    """Open a seekable reader over the file's raw bytes."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def published_file(address: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file that is renamed to `address` on success.

    A failed write deletes the temporary file, so only executor loss leaves one behind. A task
    that runs twice publishes the file twice.
    """
    file_system, path = _resolve_filesystem(address)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = address.split(":", 1)
    # Hadoop and Arrow use different URI schemes for S3.
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
