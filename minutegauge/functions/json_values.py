"""Recover the original types and source text of JSON values, which Spark's parsers discard."""

from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from minutegauge.functions.arrays import bind, scan
from minutegauge.functions.text import first_matching_label

_BYTE_ORDER_MARK = "\ufeff"
_STRING_PATTERN = r'"(?:[^"\\]++|\\(?s:.))*+"'

# Matches a string literal, a structural character, or the text between them.
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|["\[\]{{}},:]|[^"\[\]{{}},:]++'

# Matches a field value that a parser would reformat: 1.50, 1e3, -0, or any nested value.
_LOSSY_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?\d++[.eE])'

# Capped at 1,000 digits because the parsers reject longer numbers.
_LONG_INTEGER_PATTERN = (
    rf"({_STRING_PATTERN})|(?<![\d.eE+-])(-?[1-9])\d{{18,999}}+(?![\d.eE])"
)


def strip_byte_order_mark(line: Column) -> Column:
    """Strip a leading BOM, as the file reader does. Concatenating files can leave one behind."""
    return when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def is_json_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return value.try_cast("struct<any_field: variant>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant.

    Any number with a fraction or exponent is 'decimal', including 200.0. A variant cannot
    distinguish an integer wider than 64 bits from a decimal; see `truncate_long_integers`.
    """
    schema = schema_of_variant(value)
    return first_matching_label(
        {
            "string": schema == "STRING",
            "integer": schema == "BIGINT",
            "null": schema == "VOID",
            "decimal": (schema == "DOUBLE") | schema.startswith("DECIMAL"),
            "boolean": schema == "BOOLEAN",
            "array": schema.startswith("ARRAY"),
            "object": schema.startswith("OBJECT"),
        }
    )


def truncate_long_integers(line: Column) -> Column:
    """Truncate very long integers to their first digit, for callers that only need types."""
    truncated = regexp_replace(line, _LONG_INTEGER_PATTERN, "$1$2")
    return when(line.rlike(r"\d{19}"), truncated).otherwise(line)


def has_lossy_value(line: Column) -> Column:
    """Return whether parsing the line's values as strings might alter their source text."""
    return line.rlike(_LOSSY_VALUE_PATTERN)


def quote_json_values(line: Column) -> Column:
    """Quote numeric and nested field values in a valid JSON line to preserve their source text."""

    def quote_tokens(tokens: Column, depths: Column, record_depth: Column) -> Column:
        def quote_token(token: Column, i: Column) -> Column:
            escaped = regexp_replace(to_json(array(token)), r'^\["|"\]\z', "")
            opening, closing = (
                when(depths[i + n] == record_depth, '"') for n in (0, 1)
            )
            is_nested = greatest(depths[i], depths[i + 1]) > record_depth
            number = regexp_replace(token, r"^\s*(-?\d\S*)\s*\z", '"$1"')
            return when(is_nested, concat_ws("", opening, escaped, closing)).otherwise(
                number
            )

        return array_join(transform(tokens, quote_token), "")

    def rebuild_line(tokens: Column) -> Column:
        record_depth = when(line.rlike(r"^\s*\["), 2).otherwise(1)
        layout = struct(
            _nesting_depths(tokens).alias("depths"), record_depth.alias("of_records")
        )
        return bind(
            layout, lambda x: quote_tokens(tokens, x["depths"], x["of_records"])
        )

    return bind(_tokenize(line), rebuild_line)


def field_end_offsets(line: Column) -> Column:
    """Return the zero-based offsets of the commas that separate the first object's fields."""

    def find_comma_offsets(tokens: Column, layout: Column) -> Column:
        def get_comma_offset(token: Column, i: Column) -> Column:
            in_first_object = (layout["depths"][i] == 1) & ~layout["closed_at"].between(
                1, i
            )
            return when((token == ",") & in_first_object, layout["starts"][i])

        return array_compact(transform(tokens, get_comma_offset))

    def build_layout(tokens: Column, depths: Column) -> Column:
        is_object_end = transform(
            tokens, lambda _, i: (depths[i] == 1) & (depths[i + 1] == 0)
        )
        return struct(
            depths.alias("depths"),
            scan(transform(tokens, lambda token: length(token)), add).alias("starts"),
            array_position(is_object_end, True).alias("closed_at"),
        )

    def compute_offsets(tokens: Column) -> Column:
        layout = bind(
            _nesting_depths(tokens), lambda depths: build_layout(tokens, depths)
        )
        return bind(layout, lambda x: find_comma_offsets(tokens, x))

    return when(line.rlike(r"^\s*\{"), bind(_tokenize(line), compute_offsets))


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(line, lit(_TOKEN_PATTERN), 0)


def _nesting_depths(tokens: Column) -> Column:
    """Return the nesting depth before each token and after the last one."""

    def get_depth_delta(token: Column) -> Column:
        return when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)

    return scan(transform(tokens, get_depth_delta), add)
