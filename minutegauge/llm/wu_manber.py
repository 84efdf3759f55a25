"""Multi-pattern byte string search using the Wu-Manber algorithm.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from collections.abc import Iterator

import numpy as np

from minutegauge.llm import words

# A table's shortest pattern limits its maximum shift, so short patterns get separate tables.
_LENGTH_CLASSES = (8, 16, 32)
_LONGEST_WINDOW = 64

# Bytes of text scanned by each cursor. All cursors advance together in one vectorized step.
_LANE_BYTES = 512
_CANDIDATE_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of distinct patterns of at least two bytes each, indexed in input order."""

    def __init__(self, patterns: list[bytes]):
        self._text = b"".join(patterns)
        self._offsets = words.lengths_to_offsets([len(pattern) for pattern in patterns])
        self.lengths = np.diff(self._offsets)
        uint64_view = words.sliding_uint64_view(np.frombuffer(self._text, np.uint8))
        length_classes = np.digitize(self.lengths, _LENGTH_CLASSES)
        self._tables = [
            _WuManberTables(
                ids, uint64_view, self._offsets[ids], int(self.lengths[ids].min())
            )
            for ids in (
                np.flatnonzero(length_classes == value)
                for value in np.unique(length_classes)
            )
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match in `data`, including overlaps."""
        text = data.tobytes()
        uint64_view = words.sliding_uint64_view(data)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            for starts, pattern_ids in tables.candidates(uint64_view):
                pattern_starts, pattern_ends = (
                    self._offsets[pattern_ids],
                    self._offsets[pattern_ids + 1],
                )
                is_match = [
                    text.startswith(self._text[lo:hi], start)
                    for start, lo, hi in zip(
                        starts.tolist(), pattern_starts.tolist(), pattern_ends.tolist()
                    )
                ]
                matches.append(np.compress(is_match, [starts, pattern_ids], axis=1))
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids


class _WuManberTables:
    """The shift table and hash buckets for the first `window` bytes of a subset of the patterns."""

    def __init__(
        self,
        pattern_ids: np.ndarray,
        uint64_view: np.ndarray,
        starts: np.ndarray,
        min_length: int,
    ):
        window = min(min_length, _LONGEST_WINDOW)
        block_size = min(8, window // 2 + 1)
        self._last_block = window - block_size
        self._block_mask = np.uint64((1 << 8 * block_size) - 1)
        hash_bits = min(24, (len(pattern_ids) * window * 4).bit_length())
        self._dropped_bits = np.uint64(64 - hash_bits)

        self._shifts = np.full(1 << hash_bits, self._last_block + 1, np.uint8)
        for position in range(self._last_block + 1):
            self._shifts[self._hash(uint64_view[starts + position])] = (
                self._last_block - position
            )
        keys = self._bucket_keys(uint64_view, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def candidates(
        self, uint64_view: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of zero-shift positions, each paired with every pattern in its bucket."""
        positions = self._stops(uint64_view)
        keys = self._bucket_keys(uint64_view, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        batch_starts = np.flatnonzero(
            words.is_run_start(np.cumsum(sizes) // _CANDIDATE_BATCH_SIZE)
        )
        for batch in np.split(np.arange(len(positions)), batch_starts[1:]):
            indices = np.repeat(
                bucket_starts[batch], sizes[batch]
            ) + words.segment_positions(sizes[batch])
            yield np.repeat(positions[batch], sizes[batch]), self._patterns[indices]

    def _stops(self, uint64_view: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows whose last block has a shift of zero."""
        cursors = np.arange(self._last_block, len(uint64_view), _LANE_BYTES)
        ends = np.minimum(cursors + _LANE_BYTES, len(uint64_view))
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(uint64_view[cursors])]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(positions) - self._last_block

    def _bucket_keys(self, uint64_view: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine each window's suffix hash (the bucket) with its prefix hash (a further filter)."""
        return self._hash(uint64_view[starts + self._last_block]) << 32 | self._hash(
            uint64_view[starts]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            ((blocks & self._block_mask) * _HASH_MULTIPLIER) >> self._dropped_bits
        ).view(np.int64)
