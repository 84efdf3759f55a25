"""T-occurrence search (DivideSkip) over the posting lists of one tile of sets.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
2008.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to one merge step, as fitted in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Index from each token to the sorted IDs of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        n_sets = len(offsets) - 1
        self._offsets = offsets
        # All posting lists share one sorted array; each entry is its list's base plus the set ID.
        self._bases = np.unique(tokens, return_inverse=True)[1] * n_sets
        self._entries = np.sort(
            self._bases + np.repeat(np.arange(n_sets), np.diff(offsets))
        )
        self._holders = (self._entries % n_sets).tolist()

    def search(
        self, query: int, min_overlap: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for candidates sharing `min_overlap` or more tokens with `query`.

        `candidates` must be sorted ascending. The caller may remove entries between results.
        """
        bases = self._bases[self._offsets[query] : self._offsets[query + 1]]
        starts = np.searchsorted(self._entries, bases + candidates[0])
        ends = np.searchsorted(self._entries, bases + candidates[-1], "right")
        lengths = ends - starts
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return

        cost_factor = _PROBE_COST * math.log2(lengths[longest_first[0]]) + 1
        n_long = min(int(min_overlap / cost_factor), min_overlap - 1)
        long_lists = bases[longest_first[:n_long]]
        short_lists = longest_first[n_long:]
        cursors = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        for set_id, overlap in self._merge_skip(
            cursors, min_overlap - n_long, candidates
        ):
            probes = long_lists + set_id
            nearest = self._entries.take(
                np.searchsorted(self._entries, probes), mode="clip"
            )
            overlap += np.count_nonzero(nearest == probes)
            if overlap >= min_overlap:
                yield set_id, overlap

    def _merge_skip(
        self,
        cursors: Iterator[tuple[int, int]],
        min_overlap: int,
        candidates: list[int],
    ) -> Iterator[tuple[int, int]]:
        postings = self._holders
        heap = [(postings[cursor], cursor, end) for cursor, end in cursors]
        heapify(heap)
        while len(heap) >= min_overlap:
            top, popped = heap[0][0], []
            while heap and heap[0][0] == top:
                popped.append(heappop(heap))
            if len(popped) < min_overlap:
                # No ID below the head of the `min_overlap`-th list can appear in enough lists.
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target = _next_candidate(candidates, heap[0][0])
            else:
                if _next_candidate(candidates, top) == top:
                    yield top, len(popped)
                target = _next_candidate(candidates, top + 1)
            if target is None:
                return
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, cursor, end in popped:
                cursor = bisect_left(postings, target, cursor, end)
                if cursor < end:
                    heappush(heap, (postings[cursor], cursor, end))


def merge_similar(
    index: InvertedIndex, sizes: list[int], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the labels of all sets whose Jaccard similarity is at least `threshold`.

    Sets must be numbered by ascending size, and each is compared with the earlier ones. Sets that
    already share its label are skipped, so a near-duplicate group costs one match per member.
    """
    labels = labels.copy()
    for query in range(1, len(sizes)):
        candidates = _candidates(query, sizes, labels, threshold)
        for match_id in _find_similar_sets(index, query, candidates, sizes, threshold):
            labels[labels == labels[query]] = labels[match_id]
            candidates[:] = np.compress(
                labels[candidates] != labels[query], candidates
            ).tolist()
    return labels


def count_similar(
    index: InvertedIndex,
    sizes: list[int],
    labels: np.ndarray,
    copy_counts: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """For each set, sum `copy_counts` over sets with another label and similarity >= `threshold`.

    Sets must be numbered by ascending size, as in `merge_similar`.
    """
    link_counts = np.zeros(len(sizes), np.int64)
    for query in range(1, len(sizes)):
        candidates = _candidates(query, sizes, labels, threshold)
        match_ids = list(_find_similar_sets(index, query, candidates, sizes, threshold))
        link_counts[query] += copy_counts[match_ids].sum()
        link_counts[match_ids] += copy_counts[query]
    return link_counts


def _candidates(
    query: int, sizes: list[int], labels: np.ndarray, threshold: Fraction
) -> list[int]:
    """Return the sets before `query` that have a different label and are large enough to match."""
    numer, denom = threshold.as_integer_ratio()
    start = bisect_left(sizes, -(-numer * sizes[query] // denom))
    return (np.flatnonzero(labels[start:query] != labels[query]) + start).tolist()


def _find_similar_sets(
    index: InvertedIndex,
    query: int,
    candidates: list[int],
    sizes: list[int],
    threshold: Fraction,
) -> Iterator[int]:
    numer, denom = threshold.as_integer_ratio()

    def required_overlap(other: int) -> int:
        return -(-numer * (sizes[query] + sizes[other]) // (numer + denom))

    if candidates:
        for set_id, overlap in index.search(
            query, required_overlap(candidates[0]), candidates
        ):
            if overlap >= required_overlap(set_id):
                yield set_id


def _next_candidate(candidates: list[int], min_id: int) -> int | None:
    position = bisect_left(candidates, min_id)
    return candidates[position] if position < len(candidates) else None
