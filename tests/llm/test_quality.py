import zlib
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from minutegauge.llm import queries
from minutegauge.llm.quality import score_quality
from minutegauge.llm.text_statistics import STATISTICS, text_statistics
from minutegauge.schemas import INT, LONG
from tests.building import table
from tests.comparing import collect_records, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def create_labels_df(spark, rows: list[tuple]):
    return add_conflicting_columns(table(spark, rows, doc_id=LONG, quality=INT))


def test_text_statistics_are_computed_per_document():
    text = "Go go go go, 42\n# go"
    _, row, _ = text_statistics(pa.array(["go go go", text, "go go go"]))
    ratios = dict(zip(STATISTICS, np.sin(row) ** 2))
    byte_counts = {
        "capitals": 1,
        "digits": 2,
        "line_breaks": 1,
        "sentence_marks": 1,
        "symbols": 1,
    }
    word_counts = {"doubled_words": 2, "repeated_words": 3, "repeated_triples": 0}
    assert {
        name: round(ratios[name] * (len(text) + 50), 6) for name in byte_counts
    } == byte_counts
    assert {
        name: round(ratios[name] * (7 + 8), 6) for name in word_counts
    } == word_counts


def test_per_class_recall_on_held_out_documents(spark, medium_archive):
    labels_df = queries.corpus_table(spark, medium_archive, "labels")
    true_labels = dict(collect_rows(labels_df.select("doc_id", "quality")))
    actual = collect_records(queries.quality_scores(spark, medium_archive))

    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in actual
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    for quality in (0, 1):
        class_rows = [
            row
            for row in actual
            if row["held_out"] and true_labels.get(row["doc_id"]) == quality
        ]
        assert fmean(row["predicted"] == quality for row in class_rows) > 0.9


def test_scores_match_regularized_qda_posterior(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, rng.randrange(5, 90), "bb" if n % 3 else "cc"))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    ignored_labels = [(0, 0), (61, None), (62, 7), (None, 1), (999, 0)]

    scored_df = score_quality(
        documents(spark, rows + make_edge_case_rows(100)),
        create_labels_df(spark, labels + ignored_labels),
        pooling=0.3,
        shrinkage=0.2,
    )

    features = text_statistics(pa.array(dict(rows).values()))
    classes = np.array(labels)[:, 1]
    samples_by_class = [features[:60][classes == label] for label in (0, 1)]
    pooled_cov = (
        sum(np.cov(samples.T, ddof=0) * len(samples) for samples in samples_by_class)
        / 60
    )
    densities = []
    for samples in samples_by_class:
        blended_cov = 0.7 * np.cov(samples.T, ddof=0) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(pooled_cov) + 1e-4)
        centered = features - samples.mean(axis=0)
        sq_distances = np.sum(
            centered * np.linalg.solve(covariance, centered.T).T, axis=1
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-sq_distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    actual = collect_rows(scored_df)
    assert [dict(actual)[n] for n in range(90)] == pytest.approx(
        densities[1] / sum(densities)
    )
    assert len(actual) == 90 + len(make_edge_case_rows(100)) and all(
        0 <= score <= 1 for _, score in actual
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scored_df = score_quality(
        documents(spark, [(1, "one"), (2, None)]), create_labels_df(spark, labels)
    )
    assert dict(collect_rows(scored_df)) == pytest.approx({1: score, 2: score})
