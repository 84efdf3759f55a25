"""String normalisation. Only spaces (U+0020) are trimmed; tabs and no-break spaces are kept."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, when


def normalize_key(text: Column) -> Column:
    """Trim and lowercase an ID, service name or event type for comparison."""
    return lower(trim(text))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim spaces, preserving case, and return null if the result is empty."""
    return empty_as_null(trim(text))


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr
