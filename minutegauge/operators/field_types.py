"""Schema enforcement, type inference and schema drift detection for JSON records.

`records` is the output of `minutegauge.operators.records.parse_variant_records`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_date,
    when,
)

from minutegauge.functions.json_values import json_type, truncate_long_integers
from minutegauge.functions.text import first_matching_label
from minutegauge.operators.records import parse_variant_fields, parse_variant_records
from minutegauge.schemas import EVENT_FIELDS, EVENTS, INT, MALFORMED_COLUMN
from minutegauge.sources.workspace import materialize

# JSON types that each column type can hold. Mixed integers and decimals widen to double.
_COMPATIBLE_JSON_TYPES = {
    "bigint": ["integer"],
    "double": ["integer", "decimal"],
    "boolean": ["boolean"],
    "array": ["array"],
    "struct": ["object"],
}


def enforce_types(lines: DataFrame) -> DataFrame:
    """Parse `lines` into typed event fields, with a `reason` for records that violate the schema.

    Text fields must be JSON strings and numeric ones 32-bit JSON integers; any may be null or
    absent. Validation does not coerce types, so neither "200" nor 200.0 is a valid status.
    """
    typed_columns = {
        name: col(name).try_cast(EVENTS[name].dataType) for name in EVENT_FIELDS
    }
    reason = first_matching_label(
        {
            "malformed_line": col(MALFORMED_COLUMN).isNotNull(),
            **{
                f"wrong_type_{name}": ~_matches_declared_type(name, typed_columns[name])
                for name in EVENT_FIELDS
            },
        }
    )
    return (
        parse_variant_fields(lines)
        .withColumns({**typed_columns, "reason": reason})
        .drop(MALFORMED_COLUMN)
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """Infer a column type that fits all values of each top-level field, and count its non-nulls."""
    malformed_map = create_map(
        lit(MALFORMED_COLUMN), col(MALFORMED_COLUMN).cast("variant")
    )
    observed_types = col("types")
    inferred_type = first_matching_label(
        {
            "string": array_size(observed_types) == 0,
            **{
                column_type: array_size(array_except(observed_types, lit(json_types)))
                == 0
                for column_type, json_types in _COMPATIBLE_JSON_TYPES.items()
            },
        }
    )
    is_not_null = col("json_type") != "null"
    return (
        records.select(
            explode(coalesce(_record_as_map(), malformed_map)).alias(
                "field_name", "value"
            )
        )
        .groupBy("field_name", json_type(col("value")).alias("json_type"))
        .count()
        .groupBy("field_name")
        .agg(
            collect_set(when(is_not_null, col("json_type"))).alias("types"),
            F.sum(when(is_not_null, col("count")).otherwise(0)).alias("filled_records"),
        )
        .select(
            "field_name",
            inferred_type.otherwise("string").alias("inferred_type"),
            "filled_records",
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the fields and JSON types seen per landing date, flagging new or undeclared ones."""
    records = parse_variant_records(
        lines.withColumn("line_text", truncate_long_integers(lines.line_text))
    )
    # Count each record once: at its first field, or at the null row emitted if it has no fields.
    is_record_start = coalesce("position", lit(0)) == 0
    field_counts = materialize(
        records.select(
            to_date("landed_at").alias("landing_date"),
            col(MALFORMED_COLUMN).isNull().alias("well_formed"),
            posexplode_outer(_record_as_map()).alias("position", "field_name", "value"),
        )
        .groupBy(
            "landing_date", "field_name", json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("record_count"),
            count_if(is_record_start & col("well_formed")).alias("opened"),
        )
    )
    daily_counts = field_counts.groupBy("landing_date").agg(
        F.sum("opened").alias("records")
    )
    first_seen = F.min("landing_date").over(
        Window.partitionBy("field_name", "json_type")
    )
    return (
        field_counts.filter(col("field_name").isNotNull())
        .join(daily_counts, "landing_date")
        .select(
            "landing_date",
            "field_name",
            "json_type",
            "record_count",
            (col("record_count") / col("records")).alias("record_share"),
            col("field_name").isin(*EVENT_FIELDS).alias("declared"),
            (col("landing_date") == first_seen).alias("is_new"),
        )
    )


def _record_as_map() -> Column:
    return col("record").cast("map<string, variant>")


def _matches_declared_type(name: str, typed_value: Column) -> Column:
    """Check that a field has its declared type. An absent field yields null and is not an error."""
    variant_type = schema_of_variant(name)
    if EVENTS[name].dataType == INT:
        return (variant_type == "VOID") | (
            (variant_type == "BIGINT") & typed_value.isNotNull()
        )
    return variant_type.isin("VOID", "STRING")
