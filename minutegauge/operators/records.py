"""Parse a table of JSON lines for jobs that need record-level lineage.

Parsing rules and results match `minutegauge.sources.jsonl`: non-string values are preserved as
their original JSON text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    from_json,
    isnull,
    lit,
    posexplode,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from minutegauge.functions.arrays import bind
from minutegauge.functions.json_values import (
    has_lossy_value,
    is_json_object,
    quote_json_values,
    strip_byte_order_mark,
)
from minutegauge.schemas import (
    EVENT_FIELDS,
    MALFORMED_COLUMN,
    VARIANT,
    columns,
    string_schema,
)

_BLANK_LINE_PATTERN = r"^(?:\x{FEFF}?[ \t\r\n]++)?\z"

# The cheapest schema that still makes Spark validate the entire line.
_MINIMAL_SCHEMA = string_schema("event_id")


def parse_string_records(
    lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return one row per record with its line's columns, `record_no` and `fields` as strings.

    A malformed line yields one record with null fields and the raw text in `error_records`.
    """
    return _parse_records(lines, parse_string_objects(_json_text(), fields))


def parse_string_objects(line: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Parse a line into an array of structs with string `fields`, or null for invalid JSON."""
    schema = ArrayType(string_schema(*fields))

    def reparse_if_lossy(parsed: Column) -> Column:
        lossless = from_json(quote_json_values(line), schema)
        return coalesce(
            when(parsed.isNotNull() & has_lossy_value(line), lossless), parsed
        )

    return bind(from_json(line, schema), reparse_if_lossy)


def parse_variant_fields(lines: DataFrame) -> DataFrame:
    """Like `parse_string_records`, but parse event fields as variants to preserve JSON types."""
    return _parse_records(
        lines, _parse_objects(columns(**dict.fromkeys(EVENT_FIELDS, VARIANT)))
    )


def parse_variant_records(lines: DataFrame) -> DataFrame:
    """Like `parse_string_records`, but preserve all fields and types in one `record` variant."""
    document = col("document")
    elements = coalesce(document.try_cast("array<variant>"), array(document))
    parsed = (
        _drop_blank_lines(lines)
        .withColumn("document", try_parse_json(_json_text()))
        .withColumn(
            "objects", transform(elements, lambda e: when(is_json_object(e), e))
        )
    )
    return _explode_records(parsed.drop("document"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their source metadata and full text in `error_records`."""
    return (
        _with_objects(lines, _parse_objects(_MINIMAL_SCHEMA))
        .filter(_is_malformed())
        .select(
            "file_name",
            "line_no",
            "landed_at",
            col("line_text").alias(MALFORMED_COLUMN),
        )
    )


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Validate each file under the strict policy, which rejects files with any malformed line."""
    is_malformed_line = _has_content() & _is_malformed()
    is_accepted = col("first_bad_line").isNull()
    return (
        lines.withColumn("objects", _parse_objects(_MINIMAL_SCHEMA))
        .groupBy("file_name")
        .agg(
            F.min(when(is_malformed_line, col("line_no"))).alias("first_bad_line"),
            F.sum(array_size("objects")).alias("records"),
        )
        .select(
            "file_name",
            is_accepted.alias("accepted"),
            "first_bad_line",
            coalesce(when(is_accepted, col("records")), lit(0)).alias("records_loaded"),
        )
    )


def _parse_records(lines: DataFrame, objects: Column) -> DataFrame:
    return (
        _explode_records(_with_objects(lines, objects))
        .select("*", "record.*")
        .drop("record")
    )


def _json_text() -> Column:
    return strip_byte_order_mark(col("line_text"))


def _has_content() -> Column:
    return ~col("line_text").rlike(_BLANK_LINE_PATTERN)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_has_content())


def _parse_objects(schema: StructType) -> Column:
    """Parse a line's JSON objects. Spark reads a single object as a one-element array."""
    return from_json(_json_text(), ArrayType(schema))


def _with_objects(lines: DataFrame, objects: Column) -> DataFrame:
    return _drop_blank_lines(lines).withColumn("objects", objects)


def _is_malformed() -> Column:
    return coalesce(exists("objects", isnull), lit(True))


def _explode_records(parsed: DataFrame) -> DataFrame:
    records = when(col(MALFORMED_COLUMN).isNull(), col("objects"))
    return (
        parsed.withColumn(MALFORMED_COLUMN, when(_is_malformed(), col("line_text")))
        .select(
            "*",
            posexplode(records.otherwise(array(lit(None)))).alias(
                "record_no", "record"
            ),
        )
        .drop("objects")
    )
