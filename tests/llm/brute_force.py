"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from tests.brute_force import find_connected_components

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. `edges` are row index pairs."""
    component_ids = list(ids)
    for component in find_connected_components(list(edges)):
        min_id = min({ids[node] for node in component} - {None}, default=None)
        for node in component:
            component_ids[node] = min_id
    return component_ids


def near_duplicate_groups(rows: list[tuple], width=5, threshold="0.75") -> list[tuple]:
    return [row[:-1] for row in near_duplicate_links(rows, width, threshold)]


def near_duplicate_links(rows: list[tuple], width=5, threshold="0.75") -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap * denominator >= numerator * (len(a) + len(b) - overlap)
    ]
    degree_by_node = Counter(node for edge in edges for node in edge)
    degrees = [degree_by_node[node] for node in range(len(rows))]
    return list(
        zip(ids, map(len, shingle_sets), find_component_ids(ids, edges), degrees)
    )


def compute_contamination(
    text: str | None, items: list[tuple], width: int = 10
) -> tuple:
    """Return the word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(passage: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(passage))
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, passage in items:
        item_words = tokenize(passage)
        size = min(width, len(item_words))
        ngrams = {
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def find_validated_pii_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, pattern in _PII_PATTERNS.items()
        if pii_type != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii(pii_type, match[0])
    ]


def _is_valid_pii(pii_type: str, value: str) -> bool:
    digits = list(map(int, re.findall("[0-9]", value)))
    if pii_type == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            13 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
        )
    return pii_type == "email" or 9 <= len(digits) <= 15
