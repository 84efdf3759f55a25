"""Shingle sets for similarity search, pruned to the shingles shared between documents.

Most shingles occur once in a corpus. Global frequencies identify documents with too many unique
shingles to match any other, and order the remaining documents' shingles from rare to common.

Counting takes two shuffles. Each *chunk* of texts hash-partitions its distinct shingles into
*buckets*, and each bucket returns frequencies for those that occur at least twice. Shingles are
deduplicated within a chunk, so a passage found in every document does not skew any bucket.
Postings are shuffled as packed binary, one row per chunk and bucket.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from minutegauge.llm import words
from minutegauge.llm.frames import total_text_bytes
from minutegauge.llm.runtime import prepare_workers

_CHUNK_BYTES = 5 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20

# `holder` is the index of the chunk's only text with the shingle, or the negated count if several.
_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("holder", "<i2")])
_POSTING_FREQUENCY_DTYPE = np.dtype([*_POSTING_DTYPE.descr, ("frequency_class", "u1")])


def shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return `key`, `n_shingles`, `set_id` and `shared` for each (`key`, `text`) row.

    `set_id` is a 128-bit digest of the shingle set, or null for an empty set. `shared` lists the
    shingles also found in other documents, as integers sorted from rare to common. It is null if
    there are too few to reach `threshold`, and may be null on all but one row with the same set.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    min_buckets = total_text_bytes(texts) // _TEXT_BYTES_PER_BUCKET
    n_buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
    doc_schema = f"key {texts.schema['key'].dataType.simpleString()}, n_shingles long, set_id binary"
    message_schema = (
        f"bucket long, chunk long, postings binary, roster array<struct<{doc_schema}>>"
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk_slice in words.iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                chunk_id += 1
                yield _bucket_postings(batch[chunk_slice], chunk_id, width, n_buckets)

    def rank_chunk_shingles(messages: pa.Table) -> pa.Table:
        return _rank_shared_shingles(messages, threshold)

    return (
        texts.select("key", "text")
        .sortWithinPartitions(
            "key"
        )  # Chunks must be deterministic across task retries.
        .mapInArrow(emit_postings, message_schema)
        .groupBy("bucket")
        .applyInArrow(_count_shingle_frequencies, message_schema)
        .groupBy("chunk")
        .applyInArrow(rank_chunk_shingles, f"{doc_schema}, shared array<long>")
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    tokenized = words.TokenizedTexts(texts, words.WHITESPACE_SPLIT_TABLE)
    hashes = tokenized.hashes()
    shingles = words.hash_ngrams(hashes, width)
    for start, stop in pairwise(words.lengths_to_offsets(tokenized.counts).tolist()):
        if stop - start >= width:
            yield words.distinct(shingles[start : stop - width + 1])
        else:
            yield words.hash_ngrams(hashes[start:stop], stop - start)


def _bucket_postings(
    texts: pa.RecordBatch, chunk_id: int, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Partition a chunk's postings by bucket and add a metadata row in its own negative bucket.

    The metadata row lists the chunk's documents and the postings of shingles repeated within it.
    """
    sets = list(_iter_shingle_sets(texts["text"], width))
    set_ids = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    documents = pa.StructArray.from_arrays(
        [texts["key"], pa.array(sizes), pa.array(set_ids, pa.binary())],
        ["key", "n_shingles", "set_id"],
    )

    distinct_rows = list({set_id: row for row, set_id in enumerate(set_ids)}.values())
    shingles = np.concatenate([sets[row] for row in distinct_rows])
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_indices = np.repeat(np.array(distinct_rows, np.int16), sizes[distinct_rows])[
        order
    ]
    run_starts = np.flatnonzero(words.is_run_start(shingles))
    counts = np.diff(run_starts, append=len(shingles))
    is_repeated = np.repeat(counts > 1, counts)
    repeated = _pack_records(
        _POSTING_DTYPE, shingles[is_repeated], doc_indices[is_repeated]
    )
    postings = _pack_records(
        _POSTING_DTYPE,
        shingles[run_starts],
        np.where(counts > 1, -counts, doc_indices[run_starts]),
    )

    bucket_ids = (
        (postings["shingle"] >> np.uint64(32)) * np.uint64(n_buckets)
    ) >> np.uint64(32)
    used_buckets, payloads = _serialize_by_destination(postings, bucket_ids)
    return pa.record_batch(
        {
            "bucket": np.append(used_buckets.astype(np.int64), -chunk_id),
            "chunk": np.full(len(used_buckets) + 1, chunk_id),
            "postings": pa.concat_arrays(
                [payloads, words.to_binary_array(repeated, [len(repeated)])]
            ),
            "roster": pa.ListArray.from_arrays(
                [0] * (len(used_buckets) + 1) + [len(documents)], documents
            ),
        }
    )


def _count_shingle_frequencies(messages: pa.Table) -> pa.Table:
    """Return, per chunk, the frequency classes of shingles that repeat in the corpus."""
    bucket_id = messages["bucket"][0].as_py()
    if bucket_id < 0:
        return messages
    postings = words.flatten_binary_array(messages["postings"], _POSTING_DTYPE)
    order = np.argsort(postings["shingle"])
    run_ids = np.cumsum(words.is_run_start(postings["shingle"][order])) - 1
    frequencies = np.empty(len(postings))
    frequencies[order] = np.bincount(
        run_ids, np.maximum(-postings["holder"], 1)[order]
    )[run_ids]

    shared = np.flatnonzero(frequencies > 1)
    classes = np.minimum(2 * np.log2(frequencies[shared]), 63)
    shared_postings = _pack_records(
        _POSTING_FREQUENCY_DTYPE,
        postings["shingle"][shared],
        postings["holder"][shared],
        classes,
    )
    payload_ends = np.cumsum(pc.binary_length(messages["postings"]).to_numpy())
    source_rows = np.searchsorted(
        payload_ends, shared * _POSTING_DTYPE.itemsize, "right"
    )
    chunk_ids, payloads = _serialize_by_destination(
        shared_postings, messages["chunk"].to_numpy()[source_rows]
    )
    roster_type = messages["roster"].type
    columns = [
        np.full(len(chunk_ids), bucket_id),
        chunk_ids,
        payloads,
        pa.nulls(len(chunk_ids), roster_type),
    ]
    return pa.table(columns, schema=messages.schema)


def _rank_shared_shingles(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a chunk's documents, with ranked shared shingles where `threshold` is reachable."""
    is_metadata = messages["bucket"].to_numpy() < 0
    (metadata,) = messages.filter(is_metadata).to_batches()
    documents = pa.Table.from_struct_array(metadata["roster"].flatten())
    repeated = np.frombuffer(metadata["postings"][0].as_py(), _POSTING_DTYPE)
    postings = words.flatten_binary_array(
        messages["postings"].filter(~is_metadata), _POSTING_FREQUENCY_DTYPE
    )
    postings = postings[np.argsort(postings["shingle"])]

    ranks = postings["frequency_class"].astype(np.int64) << 57
    ranks |= (postings["shingle"] >> np.uint64(7)).astype(np.int64)
    is_single_doc = postings["holder"] >= 0
    doc_indices = np.concatenate(
        [postings["holder"][is_single_doc], repeated["holder"]]
    )
    repeated_ranks = ranks[np.searchsorted(postings["shingle"], repeated["shingle"])]
    ranks = np.concatenate([ranks[is_single_doc], repeated_ranks])

    counts = np.bincount(doc_indices, minlength=len(documents))
    sizes = documents["n_shingles"].to_numpy()
    is_candidate = (counts > 0) & (
        counts * threshold.denominator >= sizes * threshold.numerator
    )
    ranks = ranks[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    shared = pa.ListArray.from_arrays(
        words.lengths_to_offsets(counts * is_candidate),
        ranks[np.lexsort((ranks, doc_indices))],
        mask=pa.array(~is_candidate),
    )
    return documents.append_column("shared", shared)


def _pack_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _serialize_by_destination(
    records: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each destination and its serialized records. Equal destinations must be contiguous."""
    starts = np.flatnonzero(words.is_run_start(destinations))
    return destinations[starts], words.to_binary_array(
        records, np.diff(starts, append=len(records))
    )
