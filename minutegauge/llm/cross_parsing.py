"""Cross-parsing: greedily split texts into the longest phrases found in a language sample.

See Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993.
"""

import numpy as np

from minutegauge.llm import words

# Chunk size in bytes. Parsing is vectorised across chunks, and each chunk starts a new phrase.
CHUNK_LENGTH = 256

# This byte never occurs in valid UTF-8, so it can pad the last chunk of a text.
_PAD_SYMBOL = 0xFF


class PhraseCounter:
    """Counts phrases using a suffix automaton of the sample that restarts on each mismatch."""

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        unknown_id = len(alphabet)
        pad_id = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unknown_id, np.uint8)
        self._columns[alphabet] = np.arange(len(alphabet))
        self._columns[_PAD_SYMBOL] = pad_id

        states = _build_suffix_automaton(
            self._columns[np.frombuffer(sample, np.uint8)].tolist()
        )
        # Row c < width means a new phrase just started with symbol c. Automaton states follow.
        transitions = np.tile(
            np.arange(width, dtype=np.int32), (width + len(states), 1)
        )
        rows = np.repeat(np.arange(len(states)), [len(edges) for edges in states])
        symbols = np.array([symbol for edges in states for symbol in edges], int)
        targets = np.array(
            [target for edges in states for target in edges.values()], int
        )
        transitions[width + rows, symbols] = width + targets
        transitions[:unknown_id] = transitions[transitions[width, :unknown_id]]
        transitions[:, pad_id] = width
        transitions *= width
        self._next_row = transitions.ravel()
        self._before_any_phrase = unknown_id * width
        self._first_state_row = width * width

    def phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `chunks`. An unknown byte counts as one phrase."""
        rows = np.full(chunks.shape[1], self._before_any_phrase, np.int32)
        counts = np.zeros(chunks.shape[1], np.int16)
        for symbols in chunks:
            rows = self._next_row.take(rows + self._columns.take(symbols))
            counts += rows < self._first_state_row
        return counts


def build_chunk_matrix(texts: words.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one chunk per column, and each text's first column index."""
    lengths = np.diff(texts.offsets)
    chunk_offsets = words.lengths_to_offsets(-(-lengths // CHUNK_LENGTH))
    padded = np.full(chunk_offsets[-1] * CHUNK_LENGTH, _PAD_SYMBOL, np.uint8)
    run_lengths = np.column_stack([lengths, -lengths % CHUNK_LENGTH]).ravel()
    padded[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = texts.data
    return np.ascontiguousarray(padded.reshape(-1, CHUNK_LENGTH).T), chunk_offsets[:-1]


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 correspond to substrings of `symbols`."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in symbols:
        state, new_state = last_state, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[last_state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new_state
            state = suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = target = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
                suffix_links[target] = suffix_links[new_state] = clone
        last_state = new_state
    return edges
