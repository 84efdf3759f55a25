import zlib
from collections import Counter
from random import Random
from statistics import fmean

from hypothesis import given
from hypothesis import strategies as st

from minutegauge.llm.quotas import MoveRequest, approve_moves, balanced_split_points
from minutegauge.llm.sharding import shard_documents
from minutegauge.schemas import LONG
from tests.brute_force import group_by_key
from tests.building import inject_task_failure, table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SHARD = st.integers(0, 3)
WISHES = st.lists(
    st.builds(MoveRequest, st.integers(0, 5), SHARD, SHARD, st.integers(1, 9)),
    unique=True,
)


def compute_shard_loads(rows: list[tuple]) -> list[int]:
    return list(
        map(sum, group_by_key((shard, size) for _, size, _, shard, _ in rows).values())
    )


@given(WISHES, st.lists(st.integers(90, 110), min_size=4, max_size=4))
def test_approved_moves_never_worsen_load_limit_violations(move_requests, loads):
    approved, new_loads = approve_moves(move_requests, loads, 95, 105)
    for shard, (old, new) in enumerate(zip(loads, new_loads)):
        delta = sum(
            size * ((target == shard) - (source == shard))
            for _, source, target, size in approved
        )
        assert min(old, 95) <= new == old + delta <= max(old, 105)


def test_full_shards_can_swap_and_lower_priority_move_is_deferred():
    swap_moves = {MoveRequest(5, 0, 1, 7), MoveRequest(1, 1, 0, 7)}
    assert approve_moves([*swap_moves, MoveRequest(2, 0, 1, 7)], [50, 50], 50, 50) == (
        swap_moves,
        [50, 50],
    )


def test_balancing_fills_least_loaded_shards_first():
    assert balanced_split_points([10, 0, 99, 4], 17) == [0, 11, 11]


def test_colocates_duplicates_and_balances_shards_under_skew(spark):
    rng = Random(1)
    duplicate_texts = [generate_text(rng, rng.randrange(5, 200)) for _ in range(100)]
    unique_texts = [generate_text(rng, rng.randrange(5, 200)) for _ in range(1700)]
    rows = [
        *enumerate(
            duplicate_texts * 3 + [generate_text(rng, 150)] * 1000 + unique_texts
        ),
        *make_edge_case_rows(9000),
    ]

    actual = collect_rows(
        shard_documents(inject_task_failure(documents(spark, rows)), shards=4)
    )

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected_metadata = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_same_rows([row[:3] for row in actual], expected_metadata)
    slots_by_shard = group_by_key(row[3:] for row in actual)
    assert sorted(slots_by_shard) == [0, 1, 2, 3]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(compute_shard_loads(actual)) < 1.02 * fmean(compute_shard_loads(actual))

    shard_by_doc = {doc_id: shard for doc_id, *_, shard, _ in actual}
    assert (
        fmean(
            shard_by_doc[n] == shard_by_doc[n + 100] == shard_by_doc[n + 200]
            for n in range(100)
        )
        > 0.9
    )
    assert max(Counter(shard_by_doc[n] for n in range(300, 1300)).values()) > 550


def test_label_propagation_keeps_edge_cut_low(spark):
    rng = Random(2)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(800) for _ in range(5)
    ]
    edges_df = table(spark, [*edges, (0, None), (0, 12345)], a=LONG, b=LONG)
    documents_df = documents(spark, [(n, f"{n:09}") for n in range(800)])

    actual = collect_rows(shard_documents(documents_df, edges_df, shards=4, slack=0.05))

    shard_by_doc = {doc_id: shard for doc_id, *_, shard, _ in actual}
    assert fmean(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15
    assert all(1900 <= load <= 2100 for load in compute_shard_loads(actual))
