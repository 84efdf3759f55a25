"""Intermediate results, kept where they outlive any executor: under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from minutegauge.sources.files import hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Set only inside `tidy_workspace`, and not visible to other threads that share the session.
_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{_create_local_temp_dir().name}"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    parent_dir = _work_folder.get() or f"{get_shared_root(spark)}/minutegauge"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named scratch directory and delete it on exit."""
    scratch_dir = generate_temp_path(spark, "scratch")
    fs, fs_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(fs_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(fs_path, True)


@contextmanager
def tidy_workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in one scratch directory that is deleted on exit.

    DataFrames are lazy and may depend on those tables, so write results before the block exits.
    """
    with scratch_folder(spark) as scratch_dir:
        token = _work_folder.set(scratch_dir)
        try:
            yield
        finally:
            _work_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back, for plans that use them repeatedly.

    Unlike a cache, the written table survives executor loss and truncates the lineage. It also
    gives the optimizer accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return _write_and_read_parquet(rows, generate_temp_path(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but as a context manager that deletes the written data on exit."""
    with scratch_folder(rows.sparkSession) as scratch_dir:
        yield _write_and_read_parquet(rows, f"{scratch_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def leaving_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a multi-step DataFrame job to materialize its result and delete intermediate tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        result_path = generate_temp_path(rows.sparkSession, "step")
        with tidy_workspace(rows.sparkSession):
            return _write_and_read_parquet(job(rows, *args, **kwargs), result_path)

    return wrapper


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create a temporary directory that is reused for the lifetime of the process."""
    return tempfile.TemporaryDirectory(
        prefix="minutegauge-", ignore_cleanup_errors=True
    )


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
