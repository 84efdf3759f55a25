"""Staged table overwrites that publish new data only after it is fully written.

New data is written to a staging directory next to the table, then swapped in with two renames. The
old version is kept in a sibling `_superseded` directory for rollback, subject to the storage's
retention policy.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from minutegauge.sources.files import list_entry_names, exists, hadoop_path, move


@contextmanager
def replacing(spark: SparkSession, *tables: str) -> Iterator[list[str]]:
    """Yield a staging path for each table, and publish them only if the block succeeds."""
    with ExitStack() as stack:
        staging_paths = [
            stack.enter_context(_staging_path(spark, table)) for table in tables
        ]
        yield staging_paths
        for staging_path, table in zip(staging_paths, tables):
            if exists(spark, table):
                move(
                    spark,
                    table,
                    f"{_get_superseded_path(table)}/{_get_latest_version(spark, table) + 1}",
                )
            move(spark, staging_path, table)


def resolve_table_path(spark: SparkSession, table: str) -> str:
    """Return the path of the latest complete version, even if a swap is running or interrupted."""
    if exists(spark, table) or not (version := _get_latest_version(spark, table)):
        return table
    return f"{_get_superseded_path(table)}/{version}"


@contextmanager
def _staging_path(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a path in a new staging directory next to the table. Delete the directory on exit."""
    staging_dir = _get_sibling_path(table, f"_draft-{uuid.uuid4().hex}")
    fs, fs_path = hadoop_path(spark, staging_dir)
    fs.mkdirs(fs_path)
    try:
        yield f"{staging_dir}/rows"
    finally:
        fs.delete(fs_path, True)


def _get_latest_version(spark: SparkSession, table: str) -> int:
    return max(
        map(
            int,
            filter(str.isdecimal, list_entry_names(spark, _get_superseded_path(table))),
        ),
        default=0,
    )


def _get_superseded_path(table: str) -> str:
    return _get_sibling_path(
        table, f"_superseded/{posixpath.basename(table.rstrip('/'))}"
    )


def _get_sibling_path(table: str, name: str) -> str:
    return posixpath.join(posixpath.dirname(table.rstrip("/")), name)
