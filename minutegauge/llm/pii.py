"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Generators produce overlapping candidates. Those that pass the rule for their kind are always
accepted. Boosted trees score the rest on format and context, and calibrated thresholds decide
which to accept. Everything runs as column expressions: one scan, no shuffle and no Python on the
executors.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from minutegauge.functions.arrays import bind, scan
from minutegauge.llm.pii_candidates import PII_KINDS, candidates_of_text
from minutegauge.llm.pii_model import SpanModel, starter_model
from minutegauge.session import configure


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Return `doc_id` and its PII `spans`, sorted by kind and start, per (`doc_id`, `text`) row.

    Each span has a `kind` from `PII_KINDS`, a `start` and an exclusive `end` in code points, a
    `score`, and a `certain` flag for rule matches: a plain e-mail address, an IPv4 address, 13 to
    19 digits that pass the Luhn check, or a plus sign with 9 to 15 digits. Spans detected by the
    model (`starter_model` by default) are dropped if they are contained in another span.

    A null text has no spans. Duplicate rows are preserved. Other columns are ignored.
    """
    kind_names = array(*map(lit, PII_KINDS))
    sorted_spans = sort_array("spans")
    named_spans = transform(
        sorted_spans, lambda span: span.withField("kind", kind_names[span["kind"]])
    )
    return _with_spans(documents.select("doc_id", "text"), model).select(
        "row.doc_id", named_spans.alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    model: SpanModel | None = None,
    *,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL].

    All rows and columns are preserved. Overlapping spans use the first span's placeholder.
    `length_column`, if given, is set to the new length of each redacted text. Rows without spans,
    including those with null text, are unchanged.
    """
    redacted = when(size("spans") > 0, _redact_spans(col("text"), col("spans")))
    updates = {"text": col("redacted"), length_column: length("redacted")}
    originals = {name: col("row")[name] for name in documents.columns}
    columns = [
        (coalesce(updates[name], original) if name in updates else original).alias(name)
        for name, original in originals.items()
    ]
    return (
        _with_spans(documents, model)
        .select("row", redacted.alias("redacted"))
        .select(*columns)
    )


def _with_spans(documents: DataFrame, model: SpanModel | None) -> DataFrame:
    """Return each document as a `row` struct, with valid UTF-8 `text` and `spans` in start order."""
    configure(documents.sparkSession)
    model = model or starter_model()
    thresholds = array(*map(lit, model.thresholds))
    accepted_spans = F.filter(
        model.scored("candidates"),
        lambda span: span["certain"] | (span["score"] >= thresholds[span["kind"]]),
    )
    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    return (
        documents.select(struct("*").alias("row"), text)
        .select("row", "text", candidates_of_text().alias("candidates"))
        .select("row", "text", _outermost_spans(accepted_spans).alias("spans"))
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset preceding each span, followed by the overall maximum."""
    return scan(spans["end"], greatest)


def _outermost_spans(spans: Column) -> Column:
    def add_sort_keys(span: Column) -> Column:
        keys = [span["start"], -span["end"], ~span["certain"], -span["score"]]
        return struct(
            *(key.alias(f"key{i}") for i, key in enumerate(keys)), span.alias("span")
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            )

        return bind(_running_max_end(sorted_spans), filter_spans)

    return bind(sort_array(transform(spans, add_sort_keys))["span"], drop_nested_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in `text` with placeholders.

    The text is sliced as UTF-32 bytes, which allow constant-time offset lookups. Slicing a string
    would scan from the start each time.
    """
    placeholders = array(*(lit(f"[{kind.upper()}]") for kind in PII_KINDS))

    def build_redacted_text(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = substring(utf32_text, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(BOM_UTF32_BE), utf32_slice), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]), placeholders[span["kind"]]
            )
            return when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32_text), 2))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    redaction_inputs = struct(
        encode(text, "UTF-32").alias("wide"), _running_max_end(spans).alias("reach")
    )
    return bind(redaction_inputs, build_redacted_text)
