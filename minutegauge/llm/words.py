"""Vectorized word tokenization and hashing with NumPy, avoiding per-character loops in tasks."""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20

# Limit the chunk size: intermediate arrays are tens of times larger than the input text.
_MAX_CHUNK_BYTES = 2 << 20
_MAX_CHUNK_ROWS = 10_000

_MAX_VECTORIZED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


WHITESPACE_SPLIT_TABLE = build_translation_table(string.whitespace.encode())
NON_ALPHANUMERIC_SPLIT_TABLE = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
NON_LETTER_SPLIT_TABLE = build_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)


class TokenizedTexts:
    """Normalized texts concatenated in `data`, each as " one two three ". Nulls count as empty."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw, offsets = pack_padded_texts(texts)
        normalized = np.frombuffer(raw.translate(translation_table), np.uint8)
        is_space = normalized == SPACE
        is_extra_space = np.zeros(len(normalized), bool)
        np.logical_and(is_space[1:], is_space[:-1], out=is_extra_space[1:])
        is_extra_space[offsets[:-1]] = False
        self.data = normalized[~is_extra_space]
        self.offsets = offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), offsets
        )

    @cached_property
    def spaces(self) -> np.ndarray:
        """The positions of the spaces in `data`."""
        return np.flatnonzero(self.data == SPACE)

    @cached_property
    def first_spaces(self) -> np.ndarray:
        """The index in `spaces` of each text's leading space, followed by the total space count."""
        return np.searchsorted(self.spaces, self.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_spaces) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        gaps = np.diff(self.spaces) - 1
        starts = self.spaces[:-1][gaps > 0] + 1
        lengths = gaps[gaps > 0]
        uint64_view = sliding_uint64_view(self.data)
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + blocks)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] :][: lengths[index]]
            )
        return hashes


def pack_padded_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad each text with a space on both sides; return the concatenated bytes and text offsets."""
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    padded = pc.binary_join_element_wise(space, filled, space, empty)
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` words, indexed by the position of its first word."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:count].copy()
    for position in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[position : position + count]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position of `data` as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on short arrays."""
    values = np.sort(values)
    return values[is_run_start(values)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(length)` for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive segments of `values` in a zero-copy Arrow binary array."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def flatten_binary_array(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Concatenate all rows of a binary column into one array; the inverse of `to_binary_array`."""
    rows = pa.concat_arrays([pa.array([], column.type), *column.chunks])
    total_bytes = pc.sum(pc.binary_length(rows), min_count=0).as_py()
    return np.frombuffer(rows.buffers()[2], np.uint8, total_bytes).view(dtype)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = _MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide `texts` into bounded chunks of roughly equal byte size.

    Texts are never split, so a chunk's last text can push it over `max_bytes`.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    target_bytes = offsets[-1] // (offsets[-1] // max_bytes + 1) + 1
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + target_bytes))
        stop = min(stop, start + _MAX_CHUNK_ROWS, len(texts))
        yield slice(start, stop)
        start = stop


def map_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to `texts` in chunks of bounded size, returning one value per text."""
    return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunk_slices(texts)])
