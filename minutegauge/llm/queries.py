"""Auditable reports that run each corpus operator over the full tables in a folder.

The folder holds the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
Texts, token ids and spans appear in the reports as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
)

from minutegauge.llm.decontamination import find_contamination
from minutegauge.llm.embedding_dedup import near_duplicate_vectors
from minutegauge.llm.jaccard import near_duplicate_groups, near_duplicate_links
from minutegauge.llm.language import fit_languages
from minutegauge.llm.packing import pack_documents
from minutegauge.llm.pii import find_personal_data
from minutegauge.llm.pii_candidates import PII_KINDS
from minutegauge.llm.quality import score_quality
from minutegauge.llm.sharding import shard_documents
from minutegauge.llm.training_order import (
    read_training_index,
    read_training_shards,
    write_training_shards,
)
from minutegauge.llm.warc import read_warc, resolve_revisits, write_warc
from minutegauge.session import configure
from minutegauge.sources.workspace import generate_temp_path

GOOD_QUALITY_SCORE = 0.7


def corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus folder, `documents` by default."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and near-duplicate group."""
    return near_duplicate_groups(corpus_table(spark, folder))


def near_duplicate_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `near_duplicates` report with each document's degree in the similarity graph."""
    return near_duplicate_links(corpus_table(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds; the rest are `held_out`."""
    documents = corpus_table(spark, folder)
    held_out = _in_fold(1, folds=3)
    prediction = fit_languages(documents.filter(~held_out)).predict(col("text"))
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 16 size-balanced shards, co-locating exact duplicates."""
    return shard_documents(corpus_table(spark, folder)).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans; counts and digest cover only rule-confirmed spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(corpus_table(spark, folder)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    warc_path = generate_temp_path(spark, "warc")
    write_warc(corpus_table(spark, folder, "pages"), warc_path)
    records = read_warc(spark, warc_path).select(
        *("page_id", "record_type", "record_id", "refers_to_record", "payload_digest"),
        length("payload").cast("long").alias("payload_bytes"),
    )
    return resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each piece's position."""
    pieces = pack_documents(corpus_table(spark, folder), carried=crc32)
    return pieces.withColumnRenamed("ids", "ids_crc32")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items, using word 10-grams."""
    benchmark = corpus_table(spark, folder, "benchmark")
    return find_contamination(corpus_table(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on three quarters; the rest are `held_out`."""
    held_out = _in_fold(2, folds=4)
    labels = corpus_table(spark, folder, "labels").filter(~held_out)
    return score_quality(corpus_table(spark, folder), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write binary shards in training order, then read back sequence checksums and sources."""
    shards_path = generate_temp_path(spark, "training-shards")
    write_training_shards(corpus_table(spark, folder), shards_path)
    sequences = read_training_shards(spark, shards_path)
    digests = sequences.select("slot", "shard", crc32("ids").alias("ids_crc32"))
    return digests.join(read_training_index(spark, shards_path), "slot")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's links (cosine similarity >= 0.95), duplicate group and keep flag."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


REPORTS = (
    near_duplicates,
    near_duplicate_degrees,
    languages,
    balanced_shards,
    personal_data,
    archived_pages,
    packed_pieces,
    benchmark_overlap,
    quality_scores,
    training_sequences,
    embedding_duplicates,
)


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
