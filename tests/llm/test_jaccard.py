from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutegauge.llm import jaccard, queries
from minutegauge.llm.divide_skip import InvertedIndex, count_similar, merge_similar
from minutegauge.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from minutegauge.llm.words import lengths_to_offsets
from tests.building import inject_task_failure
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

TOKEN_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=14)


def build_inverted_lists(sets: list[set]) -> InvertedIndex:
    tokens = np.array([token for token_set in sets for token in token_set])
    return InvertedIndex(tokens, lengths_to_offsets(list(map(len, sets))))


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@settings(deadline=None)
@given(TOKEN_SETS, st.integers(1, 6), st.integers(1, 3))
def test_search_returns_candidates_meeting_min_overlap(sets, min_overlap, step):
    candidates = list(range(1, len(sets), step))
    overlaps = [(set_id, len(sets[0] & sets[set_id])) for set_id in candidates]
    matches = list(build_inverted_lists(sets).search(0, min_overlap, candidates))
    assert matches == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= min_overlap
    ]


@settings(deadline=None)
@given(TOKEN_SETS, st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]))
def test_merge_similar_preserves_components_when_skipping_connected_pairs(
    sets, threshold
):
    sets, set_ids = sorted(sets, key=len), list(range(len(sets)))
    pairs = combinations(enumerate(sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)]
    labels = merge_similar(
        build_inverted_lists(sets), list(map(len, sets)), np.array(set_ids), threshold
    )
    assert list(map(labels.tolist().index, labels)) == brute_force.find_component_ids(
        set_ids, edges
    )


@settings(deadline=None)
@given(TOKEN_SETS, st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]))
def test_count_similar_weights_cross_side_matches_by_duplicate_count(sets, threshold):
    sets, set_ids = sorted(sets, key=len), np.arange(len(sets))
    sides, duplicate_counts = set_ids % 2, set_ids + 1
    is_similar = np.array(
        [[len(a & b) >= threshold * len(a | b) for b in sets] for a in sets]
    )
    link_counts = count_similar(
        build_inverted_lists(sets),
        list(map(len, sets)),
        sides,
        duplicate_counts,
        threshold,
    )
    assert (
        link_counts.tolist()
        == ((is_similar & (sides[:, None] != sides)) @ duplicate_counts).tolist()
    )


@pytest.mark.parametrize(
    "width, threshold, tile_sets", [(5, "0.75", 128), (3, "0.8", 3)]
)
def test_groups_and_links_match_brute_force(spark, width, threshold, tile_sets):
    rng = Random(1)
    frequent_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *[frequent_text] * 40,
        *(
            replace_random_words(rng, frequent_text, rng.randrange(1, 8))
            for _ in range(150)
        ),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randrange(30))}"
            for _ in range(60)
        ),
        *edit_chain,
        *(
            make_numbered_words(0, 10),
            make_numbered_words(0, 12),
            make_numbered_words(100, 109),
            make_numbered_words(100, 111),
        ),
        *("Two Words", "two\twords\n", "words two", "É", "é"),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(1000), (None, frequent_text)]

    flaky_df = inject_task_failure(documents(spark, rows).repartition(3, "doc_id"))
    options = {
        "shingle_words": width,
        "threshold": float(threshold),
        "tile_sets": tile_sets,
    }

    expected = brute_force.near_duplicate_links(rows, width, threshold)
    assert_same_rows(
        near_duplicate_groups(flaky_df, **options), [row[:-1] for row in expected]
    )
    assert_same_rows(near_duplicate_links(flaky_df, **options), expected)


def test_counts_links_in_tight_cluster_without_search(spark, monkeypatch):
    rng = Random(4)
    searched_row_counts = []
    original_counted = jaccard._counted
    text = generate_text(rng, 200)
    rows = [(doc_id, replace_random_words(rng, text, 2)) for doc_id in range(400)]

    def counted_spy(tiles_df, *args):
        searched_row_counts.append(tiles_df.count())
        return original_counted(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_counted", counted_spy)
    result_df = near_duplicate_links(documents(spark, rows))
    assert_same_rows(result_df.select("component_id", "n_links"), [(0, 399)] * 400)
    assert searched_row_counts == [0]


def test_empty_input_returns_no_links(spark):
    assert near_duplicate_links(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, small_archive):
    rows = collect_rows(
        queries.corpus_table(spark, small_archive).select("doc_id", "text")
    )
    expected = brute_force.near_duplicate_groups(rows)
    assert len({component_id for *_, component_id in expected}) < len(rows)
    assert_same_rows(queries.near_duplicates(spark, small_archive), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(Random(2), 100)
    expected_rows = [
        (3, text),
        (5, None),
        (6, None),
        (7, "same id"),
        (7, "other text"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (3, text),
        (4, replace_random_words(Random(3), text, 1)),
        (5, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(deduplicated_df, documents(spark, expected_rows))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)
