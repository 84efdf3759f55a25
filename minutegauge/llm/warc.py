"""Write web pages to compressed WARC archives with deduplicated payloads, and read them back."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, length, lit, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from minutegauge.llm.frames import aggregate_for_skew_join
from minutegauge.llm.runtime import prepare_workers, checkpoint_to_storage
from minutegauge.llm.shared_files import create_output_folder, open_file, published_file
from minutegauge.llm.warc_format import (
    Record,
    WarcError,
    digest_label,
    encode_gzip_member,
    read_records,
)

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 5000


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_min_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row; return a `records` count per `archive`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `revisit_min_bytes` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records that refer to it. Duplicate rows produce duplicate
    records. A page with a null id is always a response. A missing URL becomes about:blank, and
    characters not allowed in a header are percent-encoded. Other columns are ignored, and empty
    input produces no archives.

    `folder` must be empty. The writer rolls over to a new archive after `archive_bytes`.
    """
    prepare_workers(pages.sparkSession)
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        bytes_written = 0
        for batch in batches:
            for page in batch.to_pylist():
                compressed = _encode_page(page, date)
                yield bytes_written // archive_bytes, compressed
                bytes_written += len(compressed)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for archive_index, members in groupby(encode_members(batches), itemgetter(0)):
            archive_uri = (
                f"{folder}/pages-{partition_id:05d}-{archive_index:05d}.warc.gz"
            )
            with published_file(archive_uri) as archive:
                record_count = sum(
                    archive.write(compressed) > 0 for _, compressed in members
                )
            yield pa.record_batch({"archive": [archive_uri], "records": [record_count]})

    annotated_pages = _with_original_ids(pages, revisit_min_bytes)
    # Sort so that a retried task writes identical archives.
    sorted_pages = annotated_pages.sortWithinPartitions("page_id", "sha1", "url")
    return checkpoint_to_storage(
        sorted_pages.mapInArrow(write_partition, "archive string, records long")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the location, main headers and `payload` of each record in `.warc.gz` files at `path`.

    Each file is streamed by one task. Every record's framing and digests are validated, and a
    corrupt record fails the read with its file and offset. Revisit records have an empty payload;
    see `resolve_revisits`. Missing headers are null, and a folder with no archives yields no rows.
    """
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_uri in batch["path"].to_pylist():
                try:
                    yield from _read_record_batches(archive_uri)
                except WarcError as error:
                    raise WarcError(f"{archive_uri}, {error}") from error

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    records = files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that each revisit refers to.

    It is null for other record types and when the response is not in `records`. The input is
    checkpointed first, so select only the columns you need.
    """
    records = checkpoint_to_storage(records)
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("response_id"), struct(*columns).alias("original")
    )
    originals = aggregate_for_skew_join(
        responses, "response_id", F.min("original").alias("original")
    )
    is_linked_revisit = col("record_type").eqNullSafe("revisit") & isnotnull(
        "refers_to_record"
    )
    join_condition = col("refers_to_record") == col("response_id")
    revisits = (
        records.where(is_linked_revisit)
        .join(originals, join_condition, "left")
        .drop("response_id")
    )
    return revisits.unionByName(
        records.where(~is_linked_revisit), allowMissingColumns=True
    )


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original_id` to revisits. Payloads are shuffled by page to avoid skew from duplicates."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        col("url").cast("binary").alias("url"),
        payload.alias("payload"),
        unhex(F.sha1(payload)).alias("sha1"),
    )
    digests = checkpoint_to_storage(
        pages.where(length("payload") >= min_bytes).select("page_id", "sha1")
    )
    originals = aggregate_for_skew_join(
        digests, "sha1", F.min("page_id").alias("original_id")
    )
    revisits = digests.join(originals, "sha1").where(
        col("page_id") > col("original_id")
    )
    return pages.join(revisits.distinct(), ["page_id", "sha1"], "left")


def _encode_page(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", safe=punctuation),
        "WARC-Payload-Digest": digest_label(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original_id"], page["sha1"])
        return encode_gzip_member(headers, http_header)
    return encode_gzip_member(headers, http_header + page["payload"])


def _record_id(page_id: int | None, sha1: bytes) -> str:
    """Return a deterministic id, so a revisit can refer to a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1.hex()}').urn}>"


def _read_record_batches(archive_uri: str) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(archive_uri) as archive:
        for record in read_records(archive):
            rows.append(_record_to_row(record, archive_uri))
            buffered_bytes += len(record.payload)
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record, archive_uri: str) -> dict:
    get_header = record.headers.get
    return {
        "archive": archive_uri,
        "offset": record.offset,
        "length": record.length,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload": record.payload,
    }
