import zlib
from random import Random
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from minutegauge.llm import queries, words
from minutegauge.llm.cross_parsing import (
    CHUNK_LENGTH,
    PhraseCounter,
    build_chunk_matrix,
)
from minutegauge.llm.language import LanguageModel, fit_languages, filter_by_language
from minutegauge.schemas import STRING
from tests.building import table
from tests.comparing import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text

LABELLED_TEXTS = [
    (generate_text(Random(seed), 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(None, "zz"), ("123", "zz"), ("no label", None)]
    return fit_languages(
        table(spark, LABELLED_TEXTS + invalid_rows, text=STRING, lang=STRING)
    )


def collect_predictions(spark, model: LanguageModel, rows: list[tuple]) -> list[tuple]:
    prediction = model.predict(col("text"))
    return collect_rows(
        documents(spark, rows).select(
            "text", prediction["lang_pred"], prediction["score"]
        )
    )


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    phrase_count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        phrase_count = phrase_count + 1
        text = text[length:]
    return phrase_count


@settings(deadline=None, max_examples=60)
@given(
    st.text("ab c", min_size=1, max_size=40),
    st.text("ab cd", max_size=60),
    st.integers(1, 12),
)
def test_phrase_counter_matches_greedy_search(sample, text, repeats):
    tokenized = words.TokenizedTexts(
        pa.array([text * repeats]), words.NON_LETTER_SPLIT_TABLE
    )
    data = tokenized.data.tobytes()
    chunks = [
        data[start : start + CHUNK_LENGTH]
        for start in range(0, len(data), CHUNK_LENGTH)
    ]
    counts = PhraseCounter(sample.encode()).phrases(build_chunk_matrix(tokenized)[0])
    assert counts.tolist() == [
        count_greedy_phrases(chunk, sample.encode()) for chunk in chunks
    ]


def test_predicts_language_of_held_out_documents(spark, medium_archive):
    true_labels = dict(
        collect_rows(
            queries.corpus_table(spark, medium_archive).select("doc_id", "lang")
        )
    )
    predictions = collect_records(queries.languages(spark, medium_archive))

    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        fmean(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out) > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(spark, model, make_edge_case_rows(1))
    assert sorted(model.samples) == sorted(SYLLABLES) and len(predictions) == len(
        make_edge_case_rows(1)
    )
    for text, language, score in predictions:
        assert 0 <= score <= 1
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES
        else:
            assert (language, score) == ("und", 0)


def test_prediction_weights_start_and_end_of_long_text_equally(spark, model):
    text = f"{generate_text(Random(50), 5000, 'aa')} {generate_text(Random(51), 9000, 'bb')}"
    assert collect_predictions(spark, model, [(1, text)]) == [(text, "bb", 1.0)]


def test_breaks_ties_alphabetically_without_small_sample_bias(spark, model):
    tied_model = LanguageModel(
        {"b": model.samples["aa"], "a": model.samples["aa"], "0": b" x "}
    )
    ((_, language, score),) = collect_predictions(
        spark, tied_model, [(1, generate_text(Random(52), 50))]
    )
    assert (language, score) == ("a", pytest.approx(0.5))


def test_model_is_invariant_to_duplicates_and_partitioning(spark, model):
    labelled_df = table(
        spark, LABELLED_TEXTS + LABELLED_TEXTS[:1] * 100, text=STRING, lang=STRING
    )
    assert fit_languages(labelled_df.repartition(3)) == model


def test_filter_rejects_unknown_scripts_unless_model_is_empty(spark, model):
    known_rows = [(1, generate_text(Random(53), 20, "cc"))] * 2
    unknown_script_rows = [(2, "совсем другой язык")]
    input_df = documents(
        spark, known_rows + unknown_script_rows + [(3, None), (4, "42")]
    )
    assert_same_rows(filter_by_language(input_df, model), documents(spark, known_rows))
    empty_model_result_df = filter_by_language(input_df, LanguageModel({}))
    assert_same_rows(
        empty_model_result_df, documents(spark, known_rows + unknown_script_rows)
    )
