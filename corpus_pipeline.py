"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the corpus folder.
All but the last return the columns that they were given, extra ones included. No documents give
no rows in every stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from minutegauge.llm.decontamination import drop_contaminated
from minutegauge.llm.jaccard import drop_near_duplicates
from minutegauge.llm.language import fit_languages, filter_by_language
from minutegauge.llm.packing import pack_documents
from minutegauge.llm.pii import redact_personal_data
from minutegauge.llm.queries import corpus_table
from minutegauge.llm.runtime import checkpoint_to_storage
from minutegauge.sources.workspace import leaving_only_its_result, tidy_workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled corpus language.

    The filter ignores a document's own language label, which may be null.
    """
    return filter_by_language(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest id) per near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating `n_chars` for changed text."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_personal_data(docs, length_column=length_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = pack_documents(docs)
    return chunks.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing to Parquet after each stage."""
    return _apply_all_stages(corpus_table(spark, sf_dir), sf_dir)


@leaving_only_its_result
def _apply_all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint_to_storage(stage(docs.sparkSession, docs, sf_dir))
    return last_stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with tidy_workspace(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
