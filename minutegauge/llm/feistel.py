"""A keyed permutation of 0 to n - 1, computed per value without a lookup table or a sort.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from minutegauge.llm.words import mix64


@dataclass(frozen=True)
class Permutation:
    """A Feistel network over the next even bit width, with cycle walking to stay below `size`."""

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Return the permuted position of each value."""
        return self._walk(values, self._subkeys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original value at each permuted position."""
        return self._walk(positions, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie between 0 and {self.size - 1}")
        half_bits = np.uint64(max(((self.size - 1).bit_length() + 1) // 2, 1))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right + subkey) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
