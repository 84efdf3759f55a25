from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutegauge.llm.decontamination import drop_contaminated, find_contamination
from minutegauge.llm.wu_manber import PatternSet
from minutegauge.schemas import LONG, STRING
from tests.building import table
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

PASSAGES = [generate_text(Random(seed), 25, "bb") for seed in range(4)]
BENCHMARK_ITEMS = [
    *zip((2, 10, 10, None), PASSAGES),
    (9, PASSAGES[0]),
    (30, "Short, but whole"),
    (31, "Q"),
    (32, "la " * 40),
    (33, None),
    (34, "?!"),
]


@settings(deadline=None)
@given(
    st.text("ab", max_size=90),
    st.lists(st.tuples(st.integers(0, 90), st.integers(2, 80))),
)
def test_pattern_set_finds_all_occurrences(text, spans):
    data = text.encode() * 9
    patterns = {data[start : start + length] for start, length in spans} | {
        b"abc",
        b"ba" * 9,
    }
    patterns = [pattern for pattern in patterns if len(pattern) > 1]

    matches = PatternSet(patterns).find(np.frombuffer(data, np.uint8))

    assert sorted(zip(*matches)) == [
        (start, pattern_id)
        for start in range(len(data))
        for pattern_id, pattern in enumerate(patterns)
        if data.startswith(pattern, start)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    words = PASSAGES[1].split()
    texts = [
        f"{generate_text(Random(9), 9000)} {PASSAGES[0]}",
        " -- ".join(PASSAGES),
        " ".join(words[3:13]),
        " ".join(words[3:12]),
        " ".join(words[12:21]),
        "SHORT but\nwhole; shortly but whole, q",
        "la " * 500,
    ]
    rows = [*enumerate(texts), (1, texts[1]), *make_edge_case_rows(100)]
    benchmark_df = add_conflicting_columns(
        table(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2], item_id=LONG, text=STRING)
    )

    result_df = find_contamination(
        documents(spark, rows), benchmark_df, broadcast_bytes=broadcast_bytes
    )

    assert_same_rows(
        result_df,
        [
            (i, *brute_force.compute_contamination(text, BENCHMARK_ITEMS))
            for i, text in rows
        ],
    )


@pytest.mark.parametrize("items, survivors", [(BENCHMARK_ITEMS, 3), ([], 4)])
def test_drop_contaminated_preserves_clean_rows_without_shuffle(
    spark, items, survivors
):
    rows = [(1, "clean"), (1, "clean"), (2, None), (3, f"leaked: {PASSAGES[3]}")]
    clean_df = drop_contaminated(
        documents(spark, rows), table(spark, items, item_id=LONG, text=STRING)
    )
    assert "Exchange" not in get_query_plan(clean_df)
    assert_same_rows(clean_df, documents(spark, rows[:survivors]))
