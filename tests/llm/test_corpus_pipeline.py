from random import Random

import numpy as np
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

import corpus_pipeline
from minutegauge.llm.runtime import checkpoint_to_storage
from minutegauge.llm.tokens import ID, default_tokenizer
from minutegauge.schemas import LONG, STRING
from tests.brute_force import group_by_key
from tests.building import table
from tests.comparing import collect_rows
from tests.llm.corpus import documents, replace_random_words, generate_text


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean = {doc_id: generate_text(rng, 20 + 9 * doc_id) for doc_id in range(40)}
    clean[40] = generate_text(rng, 20_000)
    # The email address is synthetic.
    leaked_text = generate_text(rng, 15)
    pii_text = f"{generate_text(rng, 50)} ann@mail.example"
    unknown_language = {50: None, 51: "", 52: "12 34", 53: "совсем другой язык"}
    duplicates = {60: clean[3], 61: replace_random_words(rng, clean[20], 2)}
    contaminated = {70: f"{generate_text(rng, 99)} {leaked_text}"}
    texts = clean | unknown_language | duplicates | contaminated | {80: pii_text}
    metadata_columns = {
        "lang": when(col("doc_id") < 30, "aa"),
        "n_chars": length("text").cast("long"),
    }
    docs_df = documents(spark, [*texts.items(), (0, clean[0])]).withColumns(
        metadata_columns
    )
    benchmark_df = table(spark, [(1, leaked_text)], item_id=LONG, text=STRING)
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed in zip(
        filters, [unknown_language, duplicates, contaminated, {}], strict=True
    ):
        input_df = docs_df
        docs_df = checkpoint_to_storage(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed
        }
        if name == "personal_data":
            texts[80] = pii_text.replace("ann@mail.example", "[EMAIL]")
        assert docs_df.dtypes == input_df.dtypes
        assert set(
            collect_rows(docs_df.select("doc_id", "text", "n_chars", "score"))
        ) == {(doc_id, text, len(text), "extra") for doc_id, text in texts.items()}

    packed_df = (
        pack(spark, docs_df, str(tmp_path)).orderBy("start").select("doc_id", "ids")
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert {
        i: b"".join(chunks)
        for i, chunks in group_by_key(collect_rows(packed_df)).items()
    } == {
        i: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ID
        ).tobytes()
        for i, text in texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
