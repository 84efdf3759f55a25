import math
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from minutegauge.llm.embedding_dedup import measure_recall, near_duplicate_vectors
from minutegauge.llm.multi_index import fit_index
from minutegauge.schemas import DOUBLE, LONG
from tests.building import inject_task_failure, table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import find_component_ids
from tests.llm.corpus import add_conflicting_columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, vec_id=LONG, embedding=ArrayType(DOUBLE))
    )


def test_traverse_visits_all_cells_by_ascending_distance():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(200, 7)))
    index = fit_index(vectors, 6, 0.95, 0.9)
    centroids = np.array(
        [[*row, *column] for row in index.rows for column in index.columns]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    visited = np.column_stack(list(islice(index.traverse(vectors), 99)))
    assert (visited == distances.argsort(axis=1)).all()
    assert 1 < index.probes < fit_index(vectors, 6, 0.95, 0.999).probes < 36


def test_high_recall_and_no_false_positives_regardless_of_tile_size(spark):
    rng = np.random.default_rng(2)
    bases = rng.normal(size=(1500, 32))
    near_threshold = bases[:700] + rng.normal(scale=0.3, size=(700, 32))
    dense_cluster = bases[0] + rng.normal(scale=0.15, size=(700, 32))
    vectors = np.concatenate(
        [bases, near_threshold, dense_cluster, np.repeat(bases[1:3], 200, axis=0)]
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))

    result_rows = sorted(collect_rows(near_duplicate_vectors(embeddings_df)))

    is_similar = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    ids, link_counts, components, is_kept = map(np.array, zip(*result_rows))
    true_components = np.array(
        find_component_ids(
            ids.tolist(), map(tuple, np.argwhere(np.triu(is_similar)).tolist())
        )
    )
    has_single_link = is_similar.sum(axis=1) == 1
    assert (
        link_counts <= is_similar.sum(axis=1)
    ).all() and link_counts.sum() > 0.99 * is_similar.sum()
    assert has_single_link.sum() > 500 and link_counts[has_single_link].mean() > 0.97
    assert (true_components[components] == true_components).all() and (
        components == true_components
    ).mean() > 0.99
    assert (is_kept == (ids == components)).all()
    assert_same_rows(
        near_duplicate_vectors(inject_task_failure(embeddings_df), tile_vectors=50),
        result_rows,
    )


def test_measure_recall_matches_true_recall_at_low_target(spark):
    rng = np.random.default_rng(3)
    bases = rng.normal(size=(900, 32))
    vectors = np.concatenate([bases, bases + rng.normal(scale=0.2, size=bases.shape)])
    embeddings_df = embeddings(
        spark, [*enumerate(vectors.tolist()), (-1, None), (-2, [1.0])]
    )
    result_df = near_duplicate_vectors(embeddings_df, target_recall=0.5)

    true_link_count = np.sum(
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    ) - len(vectors)
    recall = (
        sum(link_count for _, link_count, *_ in collect_rows(result_df))
        / true_link_count
    )
    assert 0.5 < recall < 0.95 and measure_recall(
        embeddings_df, result_df
    ) == pytest.approx(recall)


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        *[[0.0, 0.0]] * 2,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1e300, 0.0]),
            (11, [1e-300, 0.0]),
            (None, [2.0, 0.0]),
            (12, [1.0, 0.0, 0.0]),
        ],
        *[(20, [0.0, 1.0])] * 2,
        *[(30, [-1.0, 0.0]), (31, [-0.9501, 0.3119]), (32, [-0.9499, -0.3126])],
    ]
    assert_same_rows(
        near_duplicate_vectors(embeddings(spark, rows)),
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(8), 12, 32)),
            *[(10, 2, 10, True), (11, 2, 10, False), (None, 2, 10, False)],
            *[(20, 1, 20, True)] * 2,
            *[(30, 1, 30, True), (31, 1, 30, False)],
        ],
    )


def test_rejects_threshold_above_one(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_vectors(embeddings(spark, []), threshold=1.5)
