"""Read and write tables as directories of CSV or Parquet part files produced by the executors."""

import secrets
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from minutegauge.session import configure
from minutegauge.sources.replacing import replacing, resolve_table_path

TableFormat = Literal["csv", "parquet"]
OutputFormat = Literal[TableFormat, "json"]

# RFC 4180: quotes are doubled, whitespace is preserved, and quoted values may contain line breaks.
# Left at its default, the last option would make the reader drop NUL characters.
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Multiline CSV files cannot be split across tasks, so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000

# Determines the staging directory where a write keeps task output until the job commits.
_APP_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def write_table(
    rows: DataFrame,
    path: str,
    table_format: OutputFormat = "parquet",
    overwrite: bool = True,
) -> None:
    """Write `rows` to `path`, replacing any existing table only after the write succeeds.

    Without `overwrite`, an existing table is an error. CSV writes both nulls and empty strings as
    empty fields.
    """
    if table_format == "csv":
        writer = stringify_times_and_nested(rows).write.options(
            **_CSV_WRITE_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
    else:
        writer = rows.write
    if overwrite:
        with replacing(rows.sparkSession, path) as (staging_path,):
            writer.save(staging_path, table_format)
    else:
        writer.save(path, table_format)


def append_table(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Append `rows` to the Parquet table at `path`, partitioned by the `folders` columns.

    Spark writes share a staging directory by default, so an append would also commit any files
    left there by a killed run. A random attempt ID gives this write its own staging directory.
    """
    writer = rows.write.option(_APP_ATTEMPT_ID_KEY, 1 + secrets.randbelow(2**30))
    writer.mode("append").partitionBy(*folders).parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table_format: TableFormat = "parquet",
) -> DataFrame:
    """Read a table written by `write_table`."""
    return (
        create_table_reader(spark, table_format)
        .schema(schema)
        .load(resolve_table_path(spark, path))
    )


def create_table_reader(
    spark: SparkSession, table_format: TableFormat, multiline: bool = True
) -> DataFrameReader:
    """Create a reader whose options match those of `write_table`.

    CSV files are splittable only with `multiline=False`, which requires values without line breaks.
    """
    options = {**_CSV_DIALECT, "multiLine": multiline} if table_format == "csv" else {}
    return configure(spark).read.format(table_format).options(**options)


def write_and_read_table(
    rows: DataFrame, path: str, table_format: TableFormat = "parquet"
) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    write_table(rows, path, table_format)
    return read_table(rows.sparkSession, path, rows.schema, table_format)


def create_single_row_df(spark: SparkSession, *values: Column) -> DataFrame:
    """Create a single row of constants, which the optimizer evaluates without running a job."""
    return spark.sql("VALUES (0)").select(*values)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return create_single_row_df(spark, *null_cols).filter(lit(False))


def stringify_times_and_nested(rows: DataFrame) -> DataFrame:
    """Format timestamps as 'YYYY-MM-DD HH:MM:SS[.fraction]' and arrays and structs as JSON."""
    return rows.select(
        *[_stringify_field(field).alias(field.name) for field in rows.schema]
    )


def quoted_col(name: str) -> Column:
    """Return the column with this literal name, escaping any dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _stringify_field(field: StructField) -> Column:
    column = quoted_col(field.name)
    if isinstance(field.dataType, TimestampType):
        return column.cast("string")
    if isinstance(field.dataType, (ArrayType, StructType)):
        return to_json(column)
    return column
