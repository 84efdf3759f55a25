"""Shard rebalancing quotas, computed from per-shard totals rather than individual documents."""

from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple


class MoveRequest(NamedTuple):
    """A request to move equal-priority documents of total `size` from `source` to `target`."""

    priority: int
    source: int
    target: int
    size: int


def approve_moves(
    requests: Iterable[MoveRequest], loads: list[int], min_load: float, max_load: float
) -> tuple[set[MoveRequest], list[int]]:
    """Return the move requests that can be approved together and the resulting shard loads.

    All requests start approved so that full shards can swap documents. While a shard would end
    above `max_load` or below `min_load`, and further out of bounds than it began, its
    lowest-priority contributing request is rejected. For any source and target, approved requests
    therefore have higher priority than rejected ones.
    """
    approved, new_loads = set(requests), list(loads)
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    for request in sorted(approved, reverse=True):
        incoming[request.target].append(request)
        outgoing[request.source].append(request)
        new_loads[request.target] += request.size
        new_loads[request.source] -= request.size

    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        if new_loads[shard] > max(max_load, loads[shard]):
            request = incoming[shard].pop()
        elif new_loads[shard] < min(min_load, loads[shard]):
            request = outgoing[shard].pop()
        else:
            continue
        if request in approved:
            approved.remove(request)
            new_loads[request.target] -= request.size
            new_loads[request.source] += request.size
        pending_shards += [request.source, request.target]
    return approved, new_loads


def balanced_split_points(loads: list[int], added_bytes: int) -> list[int]:
    """Return offsets that split `added_bytes` into one range per shard to best balance `loads`."""
    eligible = sorted(range(len(loads)), key=loads.__getitem__)
    while True:
        target_load, remainder = divmod(
            added_bytes + sum(loads[shard] for shard in eligible), len(eligible)
        )
        if loads[eligible[-1]] <= target_load:
            break
        eligible.pop()
    quotas = {
        shard: target_load - loads[shard] + (rank < remainder)
        for rank, shard in enumerate(eligible)
    }
    return list(accumulate(quotas.get(shard, 0) for shard in range(len(loads) - 1)))
