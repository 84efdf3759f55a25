"""All addresses and numbers in these tests are synthetic."""

from operator import itemgetter
from random import Random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import array, col, expr, length, rand, randn, signum, struct

from minutegauge.llm.pii import find_personal_data, redact_personal_data
from minutegauge.llm.pii_examples import generate_synthetic_examples
from minutegauge.llm.pii_model import (
    RULES_ONLY,
    SpanModel,
    calibrate_threshold,
    fit_span_model,
    starter_model,
    tree_as_sql,
)
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows

FRAGMENTS = [
    *(
        "ann@mail.example",
        "a@b.c_d@e.f",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "𝄞é",
        "x",
        "\n",
        "7",
    ),
    *(
        "10.0.0.255",
        "10.0.0.256",
        "0001.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
    ),
    *("4222222222222", "+1 (202) 555-0100", "+4930123"),
]


def extract_pii_values(spark, texts: list[str]) -> list[list[tuple]]:
    spans_by_doc = dict(
        collect_rows(find_personal_data(documents(spark, enumerate(texts))))
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_rule_based_spans_match_reference_implementation(spark):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(600)]
    adversarial_texts = [
        "1 " * 50_000,
        "a@b" + ".c" * 30_000,
        "+1" + " " * 50_000,
        "1.2.3.4 x " * 3000,
    ]
    rows = [*enumerate(texts + adversarial_texts), *make_edge_case_rows(1000)]

    actual = collect_rows(find_personal_data(documents(spark, rows)))

    span_key = itemgetter("kind", "start", "end")
    assert_same_rows(
        [
            (doc_id, [span_key(span) for span in spans if span["certain"]])
            for doc_id, spans in actual
        ],
        [(doc_id, brute_force.find_validated_pii_spans(text)) for doc_id, text in rows],
    )


def test_ambiguous_spans_are_classified_by_format_and_context(spark):
    expected = {
        "write to jo [at] post [dot] org today": [("email", "jo [at] post [dot] org")],
        "seen from 2001:db8:85a3:7b1:9c:8a2e:370:7334 twice": [
            ("ip", "2001:db8:85a3:7b1:9c:8a2e:370:7334")
        ],
        "my credit card 4111 1111 1111 1112 was refused": [
            ("card", "4111 1111 1111 1112")
        ],
        "your order 4111 1111 1111 1112 has shipped": [],
        "in box 17 4111111111111111 lay": [("card", "4111111111111111")],
        "it was 4111111111111112 all along": [],
        "ring (202) 555-0100 at noon": [("phone", "(202) 555-0100")],
        "ring +1 (202) 555-0100 at noon": [("phone", "+1 (202) 555-0100")],
        "phone: 2025550100": [("phone", "2025550100")],
        "it holds 2025550100 grains": [],
        "we left at 12:30:45 with version 4.0.3019.7": [],
    }
    assert extract_pii_values(spark, list(expected)) == list(expected.values())


def test_starter_model_accuracy_on_held_out_examples(spark):
    texts, annotations = zip(
        *collect_rows(generate_synthetic_examples(spark, 5200).offset(4200))
    )
    expected = [{span["kind"] for span in spans} for spans in annotations]
    is_correct = [
        {kind for kind, _ in values} == kinds
        for text, values, kinds in zip(
            texts, extract_pii_values(spark, texts), expected
        )
        if not brute_force.find_validated_pii_spans(text)
    ]
    assert sum(is_correct) > 0.96 * len(is_correct)


def test_redaction_changes_only_pii_spans_without_shuffle_or_python_udfs(spark):
    redactions = {
        "\ufeff𝄞 ann@mail.example\ufeff, 10.0.0.1": "\ufeff𝄞 [EMAIL]\ufeff, [IP]",
        "4111111111111111@10.0.0.1.example!": "[EMAIL]!",
        "1.2.3.4 x " * 3000: "[IP] x " * 3000,
    }
    before, after = (
        [*enumerate(texts), *make_edge_case_rows(9)]
        for texts in (redactions, redactions.values())
    )
    length_column = {"n_chars": length("text").cast("long")}
    input_df = documents(spark, before).withColumns(length_column)

    redacted_df = redact_personal_data(input_df, length_column="n_chars")

    assert redacted_df.dtypes == input_df.dtypes
    assert not any(
        node in get_query_plan(redacted_df)
        for node in ("Exchange", "Python", "Arrow", "Pandas")
    )
    assert_same_rows(redacted_df, documents(spark, after).withColumns(length_column))


@pytest.mark.parametrize(
    "precision, threshold", [(1.0, 0.75), (0.75, 0.3), (0.6, 0.05)]
)
def test_calibration_selects_lowest_threshold_meeting_target_precision(
    precision, threshold
):
    labeled_scores = [(0.9, 1), (0.8, 1), (0.7, 0), (0.4, 1), (0.2, 0), (0.1, 1)]
    assert calibrate_threshold(labeled_scores, precision) == pytest.approx(threshold)
    assert calibrate_threshold([(0.9, 0)], precision) > 1


def test_tree_as_sql_matches_spark_ml_predictions(spark):
    features = array(rand(1) * 1e-7, randn(2) * 1e9)
    label = (features[0] * signum(features[1])).alias("label")
    span = struct(features.alias("features")).alias("span")
    train_df = spark.range(300).select(span, label)
    train_df = train_df.withColumn("features", array_to_vector(col("span.features")))
    tree = DecisionTreeRegressor(maxDepth=4).fit(train_df)

    predictions_df = tree.transform(train_df).select(
        "prediction", expr(tree_as_sql(tree.toDebugString))
    )

    assert tree.numNodes > 3
    assert all(
        ml_pred == sql_pred for ml_pred, sql_pred in collect_rows(predictions_df)
    )


def test_model_json_round_trip_and_rules_only_fallback(spark):
    assert SpanModel.from_json(starter_model().to_json()) == starter_model()
    assert fit_span_model(generate_synthetic_examples(spark, 0)) == RULES_ONLY
