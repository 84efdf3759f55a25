"""Parquet tables updated in numbered batches, so an interrupted job can be safely rerun.

Each batch is a regular Spark write to its own directory, `batch=<number>`. Readers load only
committed batches (those with a `_SUCCESS` marker), so each batch becomes visible atomically. A
table has one writer at a time, which commits a batch before starting a later one.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, to_date, when
from pyspark.sql.types import StructType

from minutegauge.schemas import LONG, STRING, columns
from minutegauge.session import configure
from minutegauge.sources import files
from minutegauge.sources.tables import empty_table

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Sentinel `day` value for a table that is not partitioned by date.
_UNDATED_PARTITION = ""


@dataclass(frozen=True)
class BatchTable:
    """A table written one batch at a time. Columns missing from a batch are read as null.

    With `dated_by`, each batch is partitioned by the date of that column, as `day=<date>`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None
    written: set[int] = field(default_factory=set, init=False, compare=False)

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self.folder(batch)}/_SUCCESS")

    def latest(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return next(filter(self.has, reversed(self.started())), -1)

    def started(self) -> list[int]:
        """Return all batch numbers, committed or not, in ascending order."""
        return sorted(map(int, files.list_entry_names(self.spark, self.path, "batch=")))

    def days(self, batch: int) -> list[str]:
        """List the batch's date partitions from storage, so readers need not set `dated_by`."""
        names = files.list_entry_names(self.spark, self.folder(batch))
        if any(name.startswith("part-") for name in names):
            return [_UNDATED_PARTITION]
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]

    def folder(self, batch: int, day: str = _UNDATED_PARTITION) -> str:
        """Return the path of a batch or one of its date partitions."""
        return f"{self.path}/batch={batch}" + (f"/day={day}" if day else "")

    def write(self, rows: DataFrame, batch: int, merge_files: bool = False) -> None:
        """Write `rows` as this batch, overwriting any previous attempt.

        `merge_files` adds a shuffle to produce fewer, evenly sized files per date partition.
        """
        partition_cols = ["day"] if self.dated_by else []
        rows = rows.withColumns(
            {name: to_date(self.dated_by) for name in partition_cols}
        )
        writer = (
            rows.hint("rebalance", *partition_cols) if merge_files else rows
        ).write
        writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self.folder(batch), "overwrite", partition_cols
        )
        self.written.add(batch)

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write `rows` as this batch unless it is already committed; return the stored batch."""
        if not self.has(batch):
            self.write(rows, batch)
        return self.read([batch])

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batches is None:
            return self.read_since(0)
        return self.read_parts((batch, _UNDATED_PARTITION) for batch in batches).drop(
            "batch"
        )

    def read_since(self, first_batch: int) -> DataFrame:
        """Read committed batches from `first_batch` onward. Only the last needs a commit check."""
        last_batch = self.latest()
        df = self._scan([self.path] if last_batch >= first_batch else [])
        return df.filter(col("batch").between(first_batch, last_batch)).drop("batch")

    def read_parts(self, partitions: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given (batch, day) partitions, including the `batch` column."""
        return self._scan([self.folder(*partition) for partition in partitions])

    def release(self, batch: int, retained_days: Collection[str] = ()) -> list[str]:
        """Expire a batch, except for the partitions in `retained_days`.

        Only data written by this instance is deleted. Expired directories from earlier runs are
        left in place, and their paths are returned.
        """
        expired_days = [day for day in self.days(batch) if day not in retained_days]
        paths = [
            self.folder(batch, day)
            for day in (expired_days if retained_days else [_UNDATED_PARTITION])
        ]
        if batch not in self.written:
            return paths
        for path in paths:
            fs, fs_path = files.hadoop_path(self.spark, path)
            fs.delete(fs_path, True)
        if not retained_days:
            self.written.remove(batch)
        return []

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = columns(self.schema, batch=LONG)
        if not paths:
            return empty_table(self.spark, schema)
        reader = configure(self.spark).read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


@dataclass(frozen=True)
class CommitLog:
    """A log of small, numbered table metadata entries. Writing an entry commits a step."""

    spark: SparkSession
    path: str

    def write(self, number: int, entry: dict) -> None:
        """Write the commit entry for a step whose data is fully written."""
        files.write_small_file(
            self.spark, f"{self.path}/note-{number}", json.dumps(entry).encode()
        )

    def latest(self, before: int | None = None) -> tuple[int, dict]:
        """Return the latest (number, entry), optionally below `before`, or (-1, {}) if none."""
        versions = map(int, files.list_entry_names(self.spark, self.path, "note-"))
        version = max((n for n in versions if before is None or n < before), default=-1)
        if version < 0:
            return version, {}
        return version, json.loads(
            files.read_small_file(self.spark, f"{self.path}/note-{version}")
        )


class KeyedTable:
    """A merge-on-read table with one row per non-null key: a snapshot plus later change batches.

    An upsert writes only the changed rows. Every `compact_after` batches, the changes are
    compacted into the snapshot to keep reads fast. With `dated_by`, a timestamp column in the key,
    both are partitioned by date, so a batch reads and compacts only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None = None,
        compact_after: int = 32,
    ) -> None:
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by
        self.compact_after = compact_after
        change_schema = columns(schema, change_type=STRING)
        self._changes = BatchTable(spark, f"{path}/changes", change_schema, dated_by)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema, dated_by)
        # Manifests that map each date partition to the `_snapshots` batch containing it.
        self._homes = CommitLog(spark, f"{path}/homes")

    def next_batch(self) -> int:
        """Return the batch number after the latest committed snapshot or change batch."""
        snapshot_batch, _, pending_batches = self._state()
        return snapshot_batch + len(pending_batches) + 1

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Overwrite the table with `rows`, unless an earlier attempt at this batch already did."""
        if self._homes.latest()[0] != batch:
            self._write_snapshot(rows, batch, {}, merge_files=bool(self.dated_by))

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Insert or update `rows` by key, deleting keys whose `change_type` is 'deleted'.

        `batch` must be the next batch, or a retry of the latest, which is then overwritten. Any
        other number means that the job's checkpoint does not belong to this table.
        """
        snapshot_batch, manifest, pending_batches = self._state()
        expected_batch = snapshot_batch + len(pending_batches) + 1
        if batch not in (expected_batch, *pending_batches[-1:]):
            raise ValueError(
                f"the next batch of {self.path} is {expected_batch}, not {batch}"
            )
        if batch == expected_batch and len(pending_batches) >= self.compact_after:
            self._compact(snapshot_batch, manifest, pending_batches)
        if "change_type" not in rows.columns:
            rows = rows.withColumn("change_type", lit("upserted"))
        self._changes.write(rows.select(*self._changes.schema.names), batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._current_rows(before).select(*self.schema.names)

    def read_dates_of(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but pruned to the dates in `rows`. Scans `rows` to collect those dates."""
        days = rows.select(to_date(self.dated_by).cast("string")).distinct().collect()
        return self._current_rows(before, {day for (day,) in days}).select(
            *self.schema.names
        )

    def read_after(self, batch: int) -> DataFrame:
        """Read the table as of its latest batch, with `change_type` on rows that batch wrote."""
        change_type = when(col("batch") == batch, col("change_type")).alias(
            "change_type"
        )
        return self._current_rows(batch + 1).select(*self.schema.names, change_type)

    def _state(
        self, before: int | None = None
    ) -> tuple[int, dict[str, int], list[int]]:
        """Return the latest snapshot batch, its manifest, and only the change batches after it."""
        snapshot_batch, manifest = self._homes.latest(before)
        later_batches = (
            count(snapshot_batch + 1)
            if before is None
            else range(snapshot_batch + 1, before)
        )
        return (
            snapshot_batch,
            manifest,
            list(takewhile(self._changes.has, later_batches)),
        )

    def _current_rows(
        self, before: int | None, days: set[str] | None = None
    ) -> DataFrame:
        def prune_partitions(
            partitions: Iterable[tuple[int, str]],
        ) -> list[tuple[int, str]]:
            return [
                (batch, day) for batch, day in partitions if days is None or day in days
            ]

        _, manifest, pending_batches = self._state(before)
        changed_partitions = (
            (batch, day)
            for batch in pending_batches
            for day in self._changes.days(batch)
        )
        changes_df = self._changes.read_parts(prune_partitions(changed_partitions))
        snapshot_df = self._snapshots.read_parts(
            prune_partitions((batch, day) for day, batch in manifest.items())
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key), self.key, "left_anti"
        )
        if len(pending_batches) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("batch"))
            )
            changes_df = (
                changes_df.withColumn("age", row_num)
                .filter(col("age") == 1)
                .drop("age")
            )
        upserts_df = changes_df.filter(col("change_type") != "deleted")
        return upserts_df.unionByName(unchanged_df, allowMissingColumns=True)

    def _compact(
        self, snapshot_batch: int, manifest: dict[str, int], pending_batches: list[int]
    ) -> None:
        changed_days = {
            day for batch in pending_batches for day in self._changes.days(batch)
        }
        unchanged_partitions = {
            day: batch for day, batch in manifest.items() if day not in changed_days
        }
        self._write_snapshot(
            self._current_rows(None, changed_days),
            pending_batches[-1],
            unchanged_partitions,
        )
        # Readers may still be using the snapshot just replaced, so expire only older data.
        for batch in [
            batch for batch in self._changes.written if batch <= snapshot_batch
        ]:
            self._changes.release(batch)
        for batch in [
            batch for batch in self._snapshots.written if batch < snapshot_batch
        ]:
            self._snapshots.release(
                batch, [day for day in manifest if manifest[day] == batch]
            )

    def _write_snapshot(
        self,
        rows: DataFrame,
        batch: int,
        unchanged_partitions: dict[str, int],
        merge_files: bool = True,
    ) -> None:
        self._snapshots.write(rows.select(*self.schema.names), batch, merge_files)
        self._homes.write(
            batch,
            unchanged_partitions | dict.fromkeys(self._snapshots.days(batch), batch),
        )
