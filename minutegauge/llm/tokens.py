"""Tokenize documents and split them into pieces no longer than a training sequence.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, which Spark
shuffles and slices as bytes.
"""

import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from minutegauge.llm import words
from minutegauge.llm.runtime import prepare_workers

ID = np.dtype("<u4")
END_OF_DOCUMENT = 1

# Limits for the per-worker word cache, which takes about 64 MB.
_CACHE_SLOTS = 1 << 21
_CACHE_MAX_WORD_BYTES = 16
_CACHE_MAX_IDS = 7

# A plain word consists of Latin letters with optional trailing punctuation, such as "Word,".
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]{{0,8}})")

# Byte-level BPE maps non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    code for code in range(256) if code == words.SPACE or not chr(code).isprintable()
]
_BYTE_SYMBOLS = {code: 256 + index for index, code in enumerate(_UNPRINTABLE)}

# Encoding this word by word gives different ids if a tokenizer keeps or merges across whitespace.
_PROBE_TEXT = "It's  the\tfirst line,\n and of the 2nd:\r\n\x0b\x0c\u00c9t\u00e9 \u0301a 3.14 ... "


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def vocabulary_size(tokenizer_file: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int = END_OF_DOCUMENT,
    id_type: np.dtype = ID,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) into pieces: `doc_id`, `start`, `length`, `doc_tokens`, `ids`.

    Each text is encoded without added special tokens, then `end_id` is appended; null is treated
    as empty. Every piece but a document's last has `max_length` ids. Duplicate rows produce
    duplicate pieces, null ids are preserved, and other columns are ignored. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for chunk_slice in words.iter_chunk_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk_slice])
                ids = np.insert(ids, offsets[1:], end_id).astype(id_type, copy=False)
                yield _build_piece_batch(
                    batch["doc_id"][chunk_slice], ids, np.diff(offsets) + 1, max_length
                )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


class WordCache:
    """Direct-mapped cache of token ids by word. Slots store the word to rule out false hits."""

    def __init__(self, n_slots: int, max_token_id: int):
        self._words = np.zeros((n_slots, _CACHE_MAX_WORD_BYTES // 8), np.uint64)
        # An entry's first element is its token count plus one, or 0 if the slot is empty.
        self._entries = np.zeros(
            (n_slots, 1 + _CACHE_MAX_IDS), np.min_scalar_type(max_token_id)
        )

    def ids_of(
        self, distinct_words: pa.Array, encode: Callable[[str], list[int]]
    ) -> pa.Array:
        """Return each word's token ids, encoding and storing cache misses."""
        padded = pc.ascii_rpad(distinct_words, _CACHE_MAX_WORD_BYTES).cast(pa.binary())
        prefixes = pc.binary_slice(padded, 0, _CACHE_MAX_WORD_BYTES).buffers()[2]
        keys = np.frombuffer(prefixes, np.uint64, 2 * len(padded)).reshape(-1, 2)
        slots = words.mix64(words.mix64(keys[:, 0]) + keys[:, 1]) % len(self._words)
        slots = slots.astype(np.int64)
        fits_key = pc.binary_length(padded).to_numpy() == _CACHE_MAX_WORD_BYTES
        cached_keys = self._words.take(slots, axis=0)
        entries = self._entries.take(slots, axis=0)
        hit = (
            fits_key
            & (cached_keys[:, 0] == keys[:, 0])
            & (cached_keys[:, 1] == keys[:, 1])
            & (entries[:, 0] > 0)
        )

        hit_entries = entries[hit]
        counts = entries[hit, 0] - 1
        cached_ids = hit_entries[:, 1:][
            np.arange(_CACHE_MAX_IDS) < counts[:, None]
        ].astype(ID)
        cached = pa.ListArray.from_arrays(words.lengths_to_offsets(counts), cached_ids)
        encoded = pa.array(
            map(encode, distinct_words.filter(~hit).to_pylist()), cached.type
        )
        self._store(slots[~hit], keys[~hit], fits_key[~hit], encoded)
        indices = np.where(hit, np.cumsum(hit), len(cached) + np.cumsum(~hit)) - 1
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _store(
        self, slots: np.ndarray, keys: np.ndarray, fits_key: np.ndarray, ids: pa.Array
    ) -> None:
        counts = ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(fits_key & (counts <= _CACHE_MAX_IDS))
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        entries = np.zeros((len(cacheable), 1 + _CACHE_MAX_IDS), self._entries.dtype)
        entries[:, 0] = counts[cacheable] + 1
        entries[:, 1:][np.arange(_CACHE_MAX_IDS) < counts[cacheable, None]] = ids.take(
            cacheable
        ).flatten()
        self._words[slots[cacheable]], self._entries[slots[cacheable]] = (
            keys[cacheable],
            entries,
        )


class Encoder:
    """Tokenizer wrapper that caches ids per word when the tokenizer ignores whitespace."""

    def __init__(self, definition: str, cache_slots: int = _CACHE_SLOTS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(
            self._ids_of(word) for word in _PROBE_TEXT.split()
        )
        self._ignores_white_space = self._ids_of(_PROBE_TEXT) == list(per_word_ids)
        self._merge = self._tokenizer.model.tokenize
        self._ids_of_marks = lru_cache(maxsize=4096)(self._ids_of)
        self._has_plain_words = (
            self._ignores_white_space and self._agrees_on_plain_words()
        )
        self._memo = WordCache(cache_slots, max(self._tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        if not self._ignores_white_space:
            encoded = [np.array(self._ids_of(text), ID) for text in texts.to_pylist()]
            return np.concatenate(encoded), words.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = word_lists.flatten().dictionary_encode()
        encode_word = self._ids_of_word if self._has_plain_words else self._ids_of
        encoded = self._memo.ids_of(dict_array.dictionary, encode_word).take(
            dict_array.indices
        )
        offsets = encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return encoded.flatten().to_numpy(), offsets.astype(np.int64)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode a word. Plain words run only the BPE merges, a quarter of the tokenizer's work."""
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            return self._ids_of(word)
        symbols = match[1].lower()
        if not symbols.isascii():
            symbols = symbols.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return [token.id for token in self._merge(symbols)] + self._ids_of_marks(
            match[2]
        )

    def _agrees_on_plain_words(self) -> bool:
        """Check that preprocessing only lowercases plain words and splits off their punctuation."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            f"{letter}n{letter}{mark}"
            for letter in _LETTERS
            for mark in ("", *_PUNCTUATION)
        ]
        return all(
            self._ids_of_word(word) == self._ids_of(word) for word in added + probes
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the worker process's encoder, reusing it and its word cache across tasks."""
    return Encoder(definition)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = words.segment_positions(piece_counts) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": words.to_binary_array(ids, lengths),
        }
    )
