"""Helpers for order-insensitive result comparison and for running SQL statements on an archive."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType

from minutegauge.archive import TABLES
from minutegauge.catalog import render_statement
from minutegauge.schemas import STRING
from tests.building import table


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow, with naive UTC timestamps to match DuckDB."""
    arrow_table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in arrow_table.schema.types
    ]
    return arrow_table.cast(pa.schema(zip(arrow_table.column_names, types)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples."""
    arrow_table = to_arrow_table(result) if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts keyed by column name."""
    return to_arrow_table(df).to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    input_type: DataType = STRING,
) -> dict:
    """Apply a column function to each input and return an input-to-output mapping."""
    input_df = table(spark, zip(inputs), value=input_type)
    return dict(
        collect_rows(input_df.withColumn("output", function(input_df["value"])))
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` plan. Capturing it from stdout would not be thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def new_job_group(spark: SparkSession) -> Iterator[str]:
    """Run the block's Spark jobs in a new job group and yield its ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def count_tasks_per_stage(spark: SparkSession, job_group: str) -> list[int]:
    """Return a job group's task counts in stage order. A stream's job group is its run ID."""
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    return [stage.numTasks for stage in stages if stage]


def run_statement(name: str, archive: str) -> pa.Table:
    """Run the named SQL statement against an archive in DuckDB."""
    with duckdb.connect() as conn:
        for view in TABLES:
            conn.read_parquet(f"{archive}/{view}.parquet").create_view(view)
        return conn.sql(render_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that rows match in any order, including duplicates. Floats match to nine digits."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        sort_keys = [(name, "ascending") for name in actual.column_names]
        if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
            return
    actual_rows, expected_rows = (
        sorted(
            collect_rows(side) if isinstance(side, (DataFrame, pa.Table)) else side,
            key=_row_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row: Sequence) -> list[tuple]:
    return [(v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row]


def _rows_approx_equal(actual: Sequence, expected: Sequence) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
