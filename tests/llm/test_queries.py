"""Test report queries against their reference SQL and on empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from minutegauge.llm import queries, statements
from minutegauge.llm.__main__ import main
from minutegauge.llm.pii_candidates import PII_KINDS
from minutegauge.llm.tokens import default_tokenizer
from tests.building import get_data_file_mtimes
from tests.comparing import (
    to_arrow_table,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.llm import brute_force

EXPECTED_SCHEMAS = {
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.near_duplicate_degrees: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint"
    ),
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.balanced_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    queries.personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string"
    ),
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
    queries.packed_pieces: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    queries.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.training_sequences: (
        "slot:bigint,shard:bigint,ids_crc32:bigint,sequence_id:bigint,n_tokens:bigint,"
        "doc_ids:array<bigint>"
    ),
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def texts(spark, medium_archive) -> dict[int, str]:
    return dict(
        collect_rows(
            queries.corpus_table(spark, medium_archive).select("doc_id", "text")
        )
    )


def test_empty_tables_return_no_rows_with_expected_schema(spark, empty_corpus):
    def run_query(query) -> tuple[str, int]:
        result_df = query(spark.newSession(), empty_corpus)
        return result_df.schema.simpleString(), len(result_df.collect())

    with ThreadPoolExecutor(max_workers=4) as pool:
        actual = list(pool.map(run_query, queries.REPORTS))
    assert actual == [
        (f"struct<{columns}>", 0) for columns in EXPECTED_SCHEMAS.values()
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=["near_duplicates", "benchmark_overlap", "archived_pages"],
)
def test_report_matches_reference_sql(spark, medium_archive, query, statement):
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{medium_archive}/{view}.parquet").create_view(view)
        expected = conn.sql(statement).to_arrow_table()
    actual = to_arrow_table(query(spark, medium_archive))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_pii_counts_and_digests_match_rule_based_spans(spark, medium_archive, texts):
    actual = collect_records(queries.personal_data(spark, medium_archive))
    assert len(actual) == len(texts) and all(
        any(row[f"n_{k}"] for row in actual) for k in PII_KINDS
    )
    for row in actual:
        spans = brute_force.find_validated_pii_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{k}"] for k in PII_KINDS] == [
            sum(s[0] == k for s in spans) for k in PII_KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))


def test_packed_piece_checksums_match_token_ids(spark, medium_archive, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }

    actual = collect_records(queries.packed_pieces(spark, medium_archive))

    for row in actual:
        assert row["ids_crc32"] == zlib.crc32(
            ids[row["doc_id"]][row["start"] :][: row["length"]]
        )
    total_tokens = sum(row["length"] for row in actual)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens > 0.99 * 2048 * len({row["sequence_id"] for row in actual})


def test_cli_writes_report_and_leaves_no_checkpoints(spark, small_archive, root):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_data_file_mtimes(checkpoint_dir)
    main(["archived_pages", small_archive, root])
    pages_df = queries.corpus_table(spark, small_archive, "pages")
    assert_same_rows(
        spark.read.parquet(root).select("page_id"), pages_df.select("page_id")
    )
    assert get_data_file_mtimes(checkpoint_dir) == mtimes_before
