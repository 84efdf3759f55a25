"""Document-level text quality features for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from minutegauge.llm import words

_SENTENCE_MARKS = ".,;:'\"()-?"
_BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
}

STATISTICS = (
    "words",
    "word_length",
    *_BYTE_KINDS,
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)

# Pseudocounts added to each text's length to avoid extreme ratios for very short texts.
_PRIOR_WORDS = 8
_PRIOR_BYTES = 48

_TEXT_NUMBER_BITS = np.uint64(16)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a roughly normally distributed row of `STATISTICS` per text, treating null as empty.

    Sizes are log-transformed. Ratios use the variance-stabilizing arcsine square root transform.
    """
    raw, offsets = words.pack_padded_texts(texts)
    tokenized = words.TokenizedTexts(texts, words.WHITESPACE_SPLIT_TABLE)
    n_bytes = np.diff(offsets) + _PRIOR_BYTES
    n_words = tokenized.counts + _PRIOR_WORDS
    ratios = [
        _count_matching_bytes(chars, raw, offsets) / n_bytes
        for chars in _BYTE_KINDS.values()
    ]

    hashes = tokenized.hashes()
    text_indices = np.repeat(np.arange(len(texts)), tokenized.counts)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = words.hash_ngrams(hashes, 3)[in_same_text]
    ratios += [
        np.bincount(text_indices[1:][repeats_previous], minlength=len(texts)) / n_words,
        _count_repeated_hashes(hashes, text_indices, len(texts)) / n_words,
        _count_repeated_hashes(trigrams, text_indices[2:][in_same_text], len(texts))
        / n_words,
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.arcsin(np.sqrt(ratios))]
    )


def _count_matching_bytes(
    characters: str, raw: bytes, offsets: np.ndarray
) -> np.ndarray:
    mask = raw.translate(bytes(chr(code) in characters for code in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets))


def _count_repeated_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count each text's hash occurrences after the first. `text_indices` must be ascending."""
    shift = np.uint64(64) - _TEXT_NUMBER_BITS
    keys = np.sort(
        text_indices.astype(np.uint64) << shift | hashes >> _TEXT_NUMBER_BITS
    )
    return np.bincount(text_indices[~words.is_run_start(keys)], minlength=n_texts)
