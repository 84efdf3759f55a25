"""Generate candidate PII spans and their classifier features.

Everything here is a per-row column expression, so nothing is shuffled. The patterns use possessive
quantifiers and lookbehinds to run in linear time and avoid stack overflows on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    exists,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    rlike,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from minutegauge.functions.arrays import bind, scan
from minutegauge.session import built_once

PII_KINDS = ("email", "ip", "card", "phone")

_CANDIDATES_SCHEMA = "array<struct<kind: int, start: int, end: int, certain: boolean, features: array<double>>>"
_CONTEXT_CHARS = 32

# Context keywords that precede a value: one pattern per PII kind, then one for non-PII values.
_CUE_PATTERNS = (
    "e-?mail|mailto|write to|contact|courriel|correo",
    "ip|ipv[46]|host|server|client|address|login",
    "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone|telephone|tel|call|mobile|cell|fax|dial|telefon|teléfono|téléphone",
    "order|invoice|isbn|serial|tracking|version|build|ref|id|ticket|sku|total|mac|time|date",
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of `pattern`.

    A match that satisfies `certain` is PII by rule; the others are scored by the model. `clue`
    names a much cheaper prefilter, and texts that fail it are not searched.
    """

    kind: str
    pattern: str
    clue: str
    certain: Callable[[Column], Column] = lambda match: lit(False)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    def validate_digits(digits: Column) -> Column:
        def get_luhn_value(position: Column) -> Column:
            digit = F.ascii(substring(digits, -position, 1)) - ord("0")
            return when((position % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(
                digit
            )

        positions = sequence(lit(1), length(digits))
        checksum = aggregate(
            positions, lit(0), lambda acc, position: acc + get_luhn_value(position)
        )
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(match), validate_digits)


def _is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) | ?@ ?)"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "at_sign",
        lambda match: lit(True),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++",
        "spelled",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "digit", _is_ipv4),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", "colon"
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", "digit", _passes_luhn),
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){3}(?![0-9])", "digit"
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        "digit",
    ),
)


@built_once
def candidates_of_text() -> Column:
    """Return all candidates in the `text` column: `kind`, `start`, `end`, `certain`, `features`.

    `kind` is an index into `PII_KINDS`. Offsets are zero-based code points; `end` is exclusive.
    """
    text = col("text")
    obfuscation_markers = lit(["@ ", " @", "at]", "at)", "AT]", "AT)", "dot", "DOT"])
    prefilters = struct(
        text.contains("@").alias("at_sign"),
        exists(obfuscation_markers, lambda marker: text.contains(marker)).alias(
            "spelled"
        ),
        text.rlike("[0-9]").alias("digit"),
        text.contains(":").alias("colon"),
    )

    def run_generators(flags: Column) -> Column:
        candidates = [
            when(flags[gen.clue], _generate_candidates(gen, text))
            for gen in CANDIDATE_GENERATORS
        ]
        return flatten(array_compact(array(*candidates)))

    return transform(bind(prefilters, run_generators), _featurize_candidate).cast(
        _CANDIDATES_SCHEMA
    )


def _generate_candidates(generator: CandidateGenerator, text: Column) -> Column:
    """Return the generator's candidates, or null if there are no matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )

        def build_candidate(ends: Column, match: Column, i: Column) -> Column:
            return struct(
                lit(PII_KINDS.index(generator.kind)).alias("kind"),
                (ends[i + 1] - length(match)).alias("start"),
                ends[i + 1].alias("end"),
                generator.certain(match).alias("certain"),
                match.alias("match"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(2)).alias("after"),
            )

        return bind(
            scan(offset_deltas, lambda acc, delta: acc + delta),
            lambda ends: transform(
                matches, lambda match, i: build_candidate(ends, match, i)
            ),
        )

    def locate_if_nonempty(matches: Column) -> Column:
        gaps = split(text, generator.pattern)
        return when(
            size(matches) > 0,
            bind(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps)),
        )

    return bind(regexp_extract_all(text, lit(generator.pattern), 0), locate_if_nonempty)


def _featurize_candidate(found: Column) -> Column:
    match = found["match"]
    before = found["before"]
    after = found["after"]
    kind = found["kind"]
    cue_patterns = array(
        *(lit(rf"(?iU)\b(?:{cue})\b[^\d.!?]*\.?\W*$") for cue in _CUE_PATTERNS)
    )
    format_features = [
        kind,
        length(match),
        length(_extract_digits(match)),
        regexp_count(match, lit("[0-9A-Za-z]+")),
        regexp_count(match, lit(r"\.")),
        regexp_count(match, lit(" ")),
        _passes_luhn(match),
        match.rlike(r"[\[(]|::"),
        match.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        match.rlike(r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
    ]
    context_features = [
        rlike(before, cue_patterns[kind]),
        rlike(before, cue_patterns[len(PII_KINDS)]),
        before.rlike(r"(?:\w[./-]?|[#$€])\z") | after.rlike(r"^[./-]?\w"),
        before.rlike(r"[0-9] \z") | after.rlike("^ [0-9]"),
    ]
    features = array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
    return struct(kind, found["start"], found["end"], found["certain"], features)
