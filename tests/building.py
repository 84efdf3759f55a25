"""Helpers for building small test inputs. All events, users and malformed lines are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from minutegauge import valid_events
from minutegauge.archive import TABLES
from minutegauge.schemas import (
    EVENT_FIELDS,
    INCIDENTS,
    LINES,
    RAW_EVENTS,
    STORED_METRICS,
    columns,
)
from minutegauge.sources.batch_tables import BatchTable, CommitLog
from minutegauge.streaming.job import StreamJob

BASE_TIME = datetime(2024, 2, 28, 12)

_id_counter = count()


def at(minutes: float = 0) -> datetime:
    """Return `BASE_TIME` offset by `minutes`, as a naive UTC datetime."""
    return BASE_TIME + timedelta(minutes=minutes)


def event(minutes: float = 0, **fields: object) -> dict:
    """Build a valid, successful raw event with a unique ID and a one-second ingestion delay."""
    row = {
        "event_id": f"made-up-{next(_id_counter)}",
        "timestamp": at(minutes).isoformat() + "Z",
        "service": "api",
        "event_type": "call",
        "latency_ms": 100,
        "status_code": 200,
        "user_id": "Ann",
        "error_records": None,
        "extracted_ts": at(minutes) + timedelta(seconds=1),
        **fields,
    }
    return {
        name: str(v) if isinstance(v, (int, float)) else v for name, v in row.items()
    }


def make_event_line(minutes: float = 0, **fields: object) -> str:
    """Serialize an event as a JSON line, preserving the Python types of `fields`."""
    row = event(minutes)
    defaults = {name: row[name] for name in EVENT_FIELDS} | {
        "latency_ms": 100,
        "status_code": 200,
    }
    return json.dumps(defaults | fields, ensure_ascii=False)


def make_file_rows(
    file_name: str, lines: Iterable[str], landed_at: datetime = BASE_TIME
) -> list[dict]:
    """Build the `LINES` rows for a single input file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from `rows`, treating naive timestamps as UTC."""
    return spark.createDataFrame(_rows_to_arrow(rows, schema), schema)


def create_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, RAW_EVENTS)


def create_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return valid_events(create_raw_df(spark, rows))


def create_lines_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, LINES)


def create_stored_metrics_df(
    spark: SparkSession, rows: Iterable[Sequence[str | None]]
) -> DataFrame:
    """Create a stored metrics DataFrame from rows of six strings."""
    return create_df(
        spark, [dict(zip(STORED_METRICS.names, row)) for row in rows], STORED_METRICS
    )


def create_incidents_df(
    spark: SparkSession, incidents: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame of sequentially numbered incidents from (service, start, end) rows."""
    rows = [
        dict(zip(INCIDENTS.names, (i, *incident)))
        for i, incident in enumerate(incidents)
    ]
    return create_df(spark, rows, INCIDENTS)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: DataType
) -> DataFrame:
    """Create a DataFrame from tuples, with column names and types given as keyword arguments."""
    return create_df(
        spark, [dict(zip(types, row, strict=True)) for row in rows], columns(**types)
    )


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_raw_files(directory: Path, rows: Iterable[Mapping]) -> str:
    """Write one Parquet file per raw event. Split planning counts each as 1 MB, however small."""
    directory.mkdir(parents=True)
    for i, row in enumerate(rows):
        pq.write_table(_rows_to_arrow([row], RAW_EVENTS), directory / f"{i}.parquet")
    return str(directory)


def write_archive(
    directory: Path, tables: Mapping[str, list[dict]], base: str | None = None
) -> str:
    """Write `tables` as an archive, prepending the rows of the `base` archive if given."""
    for name, schema in TABLES.items():
        arrow_table = _rows_to_arrow(tables.get(name, []), schema)
        if base:
            base_table = pq.read_table(f"{base}/{name}.parquet").cast(
                arrow_table.schema
            )
            arrow_table = pa.concat_tables([base_table, arrow_table])
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Inject a failure before the first write to `table_name` and assert that the block raises."""

    def patch_write(writer_cls: type) -> AbstractContextManager:
        original_write = writer_cls.write

        def write_or_fail(target: BatchTable | CommitLog, *args, **kwargs) -> None:
            if f"/{table_name}/" in f"{target.path}/":
                raise OSError("stopped for the test")
            original_write(target, *args, **kwargs)

        return mock.patch.object(writer_cls, "write", write_or_fail)

    with patch_write(BatchTable), patch_write(CommitLog):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def stopping_after_storing(job: StreamJob) -> Iterator[None]:
    """Fail a stream after a micro-batch is written but before Spark checkpoints the commit."""
    original_store = job.store

    def store_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_store(batch_df, batch_id)
        raise OSError("stopped for the test")

    with mock.patch.object(job, "store", store_and_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits all its output."""

    def fail_first_attempt(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each part file under `directory` to its modification time, to detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def _rows_to_arrow(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
