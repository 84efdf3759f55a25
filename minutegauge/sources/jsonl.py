"""JSON Lines readers.

A record is a JSON object, alone on its line or in a top-level array of objects. Blank lines are
skipped, and any other line is malformed. A byte order mark at the start of a line is ignored. A
missing input path is an error.
"""

import re
import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    try_parse_json,
    when,
)

from minutegauge.functions.json_values import is_json_object, strip_byte_order_mark
from minutegauge.schemas import (
    EVENT_FIELDS,
    LINES,
    MALFORMED_COLUMN,
    columns,
    string_schema,
)
from minutegauge.session import configure
from minutegauge.sources.tables import stringify_times_and_nested, quoted_col
from minutegauge.sources.workspace import materialize

MalformedPolicy = Literal["keep", "skip", "fail"]

# Spark's parse mode for each malformed-line policy.
PARSE_MODES = {"keep": "PERMISSIVE", "skip": "DROPMALFORMED", "fail": "FAILFAST"}

# JSON treats a carriage return as whitespace, so only a line feed ends a line.
_LINE_SEPARATOR = "\n"


def read_events(
    spark: SparkSession,
    path: str,
    malformed: MalformedPolicy = "keep",
    malformed_column: str = MALFORMED_COLUMN,
    fields: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Read one row per record, with the declared `fields` as string columns.

    `malformed` controls whether a malformed line is kept as a row with its text in
    `malformed_column`, is skipped, or fails the read. Only the 'keep' policy adds that column.
    """
    column_names = [*fields, malformed_column] if malformed == "keep" else fields
    reader = configure(spark).read.schema(string_schema(*column_names))
    records_df = reader.options(**_json_options(malformed, malformed_column)).json(path)
    return (
        _nullify_partial_records(records_df, malformed_column)
        if malformed == "keep"
        else records_df
    )


def is_malformed_input(error: Exception) -> bool:
    """Return whether `error` was caused by a malformed line under the 'fail' policy."""
    return "MALFORMED_RECORD_IN_PARSING" in str(error)


def read_events_inferred(
    spark: SparkSession,
    path: str,
    malformed: MalformedPolicy = "keep",
    malformed_column: str = MALFORMED_COLUMN,
) -> DataFrame:
    """Like `read_events`, but with an inferred schema, which takes an extra pass over the data.

    Field names that differ only in case require `spark.sql.caseSensitive`. An input field whose
    name collides with `malformed_column` is prefixed with 'sender_'.
    """
    corrupt_col = f"unparsed_{uuid.uuid4().hex}"
    reader = configure(spark).read.options(**_json_options(malformed, corrupt_col))
    inferred_df = reader.json(path).drop(corrupt_col)
    if malformed != "keep":
        return inferred_df
    # Spark disallows reading only the corrupt record column, as it would with no inferred fields.
    placeholder_col = f"absent_{corrupt_col}"
    records_df = reader.schema(
        columns(inferred_df.schema, string_schema(corrupt_col, placeholder_col))
    ).json(path)
    # Spark also flags a valid record that has an empty string in a field inferred as another type.
    flagged_line = coalesce(corrupt_col, placeholder_col)
    malformed_line = when(
        ~is_json_object(try_parse_json(strip_byte_order_mark(flagged_line))),
        flagged_line,
    )
    records_df = _nullify_partial_records(
        records_df.withColumn(corrupt_col, malformed_line).drop(placeholder_col),
        corrupt_col,
    )
    collision_pattern = re.compile(
        f"(sender_)*{re.escape(malformed_column)}", re.IGNORECASE
    )
    column_names = [
        f"sender_{name}" if collision_pattern.fullmatch(name) else name
        for name in inferred_df.columns
    ]
    return records_df.toDF(*column_names, malformed_column)


def pack_undeclared_fields(inferred_df: DataFrame) -> DataFrame:
    """Conform records to the `read_events` schema, with extra fields as JSON in `other_fields`."""
    declared_cols = [*EVENT_FIELDS, MALFORMED_COLUMN]
    other_fields = struct(
        *[quoted_col(name) for name in inferred_df.columns if name not in declared_cols]
    )
    flat_df = stringify_times_and_nested(
        inferred_df.withColumn("other_fields", other_fields)
    )
    exprs = {
        name: col(name) if name in flat_df.columns else lit(None)
        for name in declared_cols
    }
    string_cols = [expr.cast("string").alias(name) for name, expr in exprs.items()]
    return flat_df.select(*string_cols, "other_fields")


def watch_events(
    spark: SparkSession, folder: str, **source_options: str | int
) -> DataFrame:
    """Stream files arriving in `folder`, parsed as in `read_events` with malformed lines kept."""
    reader = configure(spark).readStream.schema(
        string_schema(*EVENT_FIELDS, MALFORMED_COLUMN)
    )
    reader = reader.options(**_json_options("keep", MALFORMED_COLUMN), **source_options)
    return _nullify_partial_records(reader.json(folder), MALFORMED_COLUMN)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed lines with their source file path."""
    return (
        configure(spark)
        .read.text(path, lineSep=_LINE_SEPARATOR)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("value").alias("line_text"),
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed lines with their source file path, line number and file arrival time.

    Large files are still read in parallel: each split numbers its own lines, and only the
    per-split line counts are sorted. The lines are materialized first, because Spark may split the
    files differently on a second scan if executors have been added or removed.
    """
    lines_df = materialize(
        configure(spark)
        .read.text(path, lineSep=_LINE_SEPARATOR)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("value").alias("line_text"),
            monotonically_increasing_id().alias("position"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets_df = materialize(
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("line_count"), F.max("position").alias("last_position"))
        .withColumn(
            "shift", F.sum("line_count").over(cumulative_window) - col("last_position")
        )
    )
    return (
        lines_df.join(offsets_df, ["file_name", "split"])
        .withColumn("line_no", col("position") + col("shift"))
        .select(*LINES.names)
    )


def _nullify_partial_records(df: DataFrame, malformed_column: str) -> DataFrame:
    """Null out the data fields of malformed records, which Spark may have partially parsed."""
    is_valid = col(malformed_column).isNull()
    fields = [name for name in df.columns if name != malformed_column]
    return df.withColumns({name: when(is_valid, quoted_col(name)) for name in fields})


def _json_options(malformed: MalformedPolicy, malformed_column: str) -> dict[str, str]:
    if malformed not in PARSE_MODES:
        raise ValueError(
            f"malformed must be one of {', '.join(PARSE_MODES)}, not {malformed!r}"
        )
    return {
        "mode": PARSE_MODES[malformed],
        "columnNameOfCorruptRecord": malformed_column,
        "lineSep": _LINE_SEPARATOR,
    }
