"""Recurring patterns in lines that failed JSON parsing, used to identify their producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from minutegauge.functions.text import (
    empty_as_null,
    first_matching_label,
    normalize_key,
)
from minutegauge.schemas import MALFORMED_COLUMN

# Regex replacements, applied in order, that mask a record's valid fields and keep the corrupt part.
# Possessive quantifiers avoid backtracking on long lines.
_RECORD_MASKS = (
    (r"\\.?", ""),
    (
        r'"[^"]*+"\s*+:\s*+(?:"[^"]*+"|[-+.\w]++|\[[^\[\]]*+\]|\{[^{}]*+\})\s*+,?\s*+',
        "<fields>",
    ),
    (r"(?:<fields>)++", "<fields>"),
    (r"\s++", ""),
)

# Equivalent masks for plain-text logs, preserving punctuation, labels and upper-case words.
_TEXT_MASKS = (
    (r"[<>]", "|"),
    (r"(?U)(?<![\w.-])(?=[\w.-]*\d)[\w.-]++", "<#>"),
    (r"(?U)\b\p{Lu}?+\p{Ll}\w*+(?![:=])", "<words>"),
    (r"\s++", " "),
    (r"<words>(?:[ -]<words>)++", "<words>"),
)

_SERVICE_PATTERN = r'"service"\s*:\s*"([^"\\]*+)"'


def corrupt_line_patterns(raw: DataFrame) -> DataFrame:
    """Summarize malformed lines by pattern, with counts, a short example and source services.

    A line is attributed to a service if its service field is intact. `top_service` is the most
    frequent one. Truncated lines that all have the same length suggest an undersized buffer.
    """
    line = col(MALFORMED_COLUMN)
    service = col("service")
    extracted_service = empty_as_null(
        normalize_key(regexp_extract(line, _SERVICE_PATTERN, 1))
    )
    service_stats = (
        raw.filter(line.isNotNull())
        .withColumns(
            {"fault": _classify_parse_error(line), "service": extracted_service}
        )
        .groupBy(
            "fault", _extract_line_pattern(line, col("fault")).alias("pattern"), service
        )
        .agg(
            count("*").alias("lines"),
            F.min("extracted_ts").alias("first_seen"),
            F.max("extracted_ts").alias("last_seen"),
            F.min(length(line)).alias("min_length"),
            F.max(length(line)).alias("max_length"),
            F.min(struct(service.isNull(), length(line), line.alias("text"))).alias(
                "example"
            ),
        )
    )
    top_service = F.min(
        when(service.isNotNull(), struct(-col("lines"), service, "lines"))
    )
    return service_stats.groupBy("fault", "pattern").agg(
        F.sum("lines").alias("line_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        count(service).alias("service_count"),
        top_service["service"].alias("top_service"),
        top_service["lines"].alias("top_service_lines"),
        F.min("example")["text"].alias("example"),
    )


def _classify_parse_error(line: Column) -> Column:
    has_record_start = line.rlike(r"^\s*(\[\s*)?\{")
    bracket_balance = regexp_count(line, lit(r"[{\[]")) - regexp_count(
        line, lit(r"[}\]]")
    )
    error_conditions = {
        "end_cut_off": has_record_start & (bracket_balance > 0),
        "broken_record": has_record_start,
        "start_cut_off": line.rlike(r"\}\]?\s*$") & (bracket_balance < 0),
    }
    return first_matching_label(error_conditions).otherwise("not_json")


def _extract_line_pattern(line: Column, error_type: Column) -> Column:
    """Mask the variable parts of a line, including the position where a record was truncated."""
    return (
        when(error_type == "end_cut_off", "{<start of a record>")
        .when(error_type == "start_cut_off", "<rest of a record>}")
        .when(error_type == "broken_record", _apply_masks(line, _RECORD_MASKS))
        .otherwise(_apply_masks(line, _TEXT_MASKS))
    )


def _apply_masks(line: Column, masks: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in masks:
        line = regexp_replace(line, pattern, replacement)
    return line
