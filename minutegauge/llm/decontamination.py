"""Benchmark decontamination: detect n-gram overlap to keep evaluation data out of training data."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from minutegauge.llm import words
from minutegauge.llm.frames import (
    integer_divide,
    aggregate_for_skew_join,
    with_running_offset,
)
from minutegauge.llm.runtime import prepare_workers, checkpoint_to_storage
from minutegauge.llm.wu_manber import PatternSet

_MATCH_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Find benchmark n-grams in each document.

    Returns `doc_id`, `n_words`, `hit_words` and `item_ids` for each (`doc_id`, `text`) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    `benchmark` item (`item_id`, `text`) is split into n-grams of `window_words` words; a shorter
    item is a single n-gram. `hit_words` holds the zero-based positions of the document's words
    covered by a matching n-gram. `item_ids` holds the matching items' IDs, sorted as strings.

    The search itself needs no shuffle. A benchmark larger than `broadcast_bytes` is split into
    chunks, the documents are scanned once per chunk, and the matches are joined.

    A null text has no words. Items with a null ID contribute to `hit_words` but not `item_ids`,
    and duplicate IDs are listed once. Duplicate documents are preserved. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    results = _with_benchmark_matches(texts, benchmark, window_words, broadcast_bytes)
    return results.select("row.doc_id", "found.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the rows with no `find_contamination` match, unchanged. Null texts are kept."""
    results = _with_benchmark_matches(
        documents, benchmark, window_words, broadcast_bytes
    )
    return results.filter(size("found.hit_words") == 0).select("row.*")


class _NgramIndex:
    """Index from distinct n-grams, space-padded " like this ", to the items containing them."""

    def __init__(self, items: list[tuple[str | None, str | None]], ngram_size: int):
        item_ids = sorted({item_id for item_id, _ in items} - {None})
        id_to_index = {item_id: i for i, item_id in enumerate(item_ids)}
        texts = pa.array([text for _, text in items], pa.string())
        tokens = words.TokenizedTexts(texts, words.NON_ALPHANUMERIC_SPLIT_TABLE)
        data = tokens.data.tobytes()
        postings = defaultdict(list)
        for (item_id, _), first, end in zip(
            items, tokens.first_spaces, tokens.first_spaces[1:]
        ):
            spaces = tokens.spaces[first:end].tolist()
            ends = spaces[min(ngram_size, len(spaces) - 1) :]
            for ngram in {
                data[start : stop + 1] for start, stop in zip(spaces, ends)
            } - {b" "}:
                postings[ngram] += [] if item_id is None else [id_to_index[item_id]]
        self._names = pa.array(item_ids, pa.string())
        self._patterns = PatternSet(list(postings))
        self._items = pa.array(postings.values(), pa.list_(pa.int32()))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `n_words`, `hit_words` and `item_ids` for each text."""
        tokens = words.TokenizedTexts(texts, words.NON_ALPHANUMERIC_SPLIT_TABLE)
        starts, ngram_ids = self._patterns.find(tokens.data)
        text_ids = np.searchsorted(tokens.offsets, starts, "right") - 1
        columns = [
            pa.array(tokens.counts),
            _covered_word_positions(
                tokens, starts, starts + self._patterns.lengths[ngram_ids] - 1
            ),
            self._items_by_text(text_ids, ngram_ids, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])

    def _items_by_text(
        self, text_ids: np.ndarray, ngram_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_ids, ngram_ids = _distinct_pairs(text_ids, ngram_ids)
        item_indices = self._items.take(ngram_ids)
        text_ids = np.repeat(text_ids, item_indices.value_lengths().to_numpy())
        text_ids, item_indices = _distinct_pairs(
            text_ids, item_indices.flatten().to_numpy()
        )
        offsets = np.searchsorted(text_ids, np.arange(n_texts + 1))
        return pa.ListArray.from_arrays(offsets, self._names.take(item_indices))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(words.distinct(left << 32 | right), 1 << 32)


def _covered_word_positions(
    tokens: words.TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text's word positions within the spans, given their bounding spaces' offsets."""
    start_counts, end_counts = (
        np.bincount(
            np.searchsorted(tokens.spaces, boundaries), minlength=len(tokens.spaces)
        )
        for boundaries in (starts, ends)
    )
    covered = np.flatnonzero(np.cumsum(start_counts - end_counts))
    offsets = np.searchsorted(covered, tokens.first_spaces)
    positions = covered - np.repeat(tokens.first_spaces[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets, positions)


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, max_bytes: int
) -> DataFrame:
    """Return each document as the struct `row`, with its matches as the struct `found`."""
    if ngram_size < 1:
        raise ValueError("window_words must be positive")
    prepare_workers(documents.sparkSession)
    search_cols = _iter_search_columns(benchmark, ngram_size, max_bytes)
    results = documents.select(
        struct("*").alias("row"), next(search_cols).alias("found")
    )
    extra_dfs = [
        checkpoint_to_storage(
            documents.select(
                sha2("text", 256).alias("digest"), inline(array(search_col))
            )
            .filter(size("hit_words") > 0)
            .dropDuplicates(["digest"])
        )
        for search_col in search_cols
    ]
    return (
        _merge_matches(results, reduce(DataFrame.union, extra_dfs))
        if extra_dfs
        else results
    )


def _iter_search_columns(
    benchmark: DataFrame, ngram_size: int, max_bytes: int
) -> Iterator[Column]:
    """Yield a column searching `text` per benchmark chunk, with one chunk in memory at a time."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    for chunk in _split_by_size(items.filter(col("text") != ""), max_bytes):
        yield _build_search_column(
            benchmark.sparkSession, _NgramIndex(chunk.collect(), ngram_size)
        )


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split items into chunks whose text size may exceed `max_bytes` by less than one item."""
    text_bytes = octet_length("text")
    total, n_items = items.agg(coalesce(F.sum(text_bytes), lit(0)), count("*")).first()
    if total <= max_bytes:
        return [items]
    offset_df = checkpoint_to_storage(
        with_running_offset(items, text_bytes, [], items.columns, n_items)
    )
    chunk_id = integer_divide(col("running_offset"), max_bytes)
    return [
        offset_df.filter(chunk_id == i).select(*items.columns)
        for i in range(total // max_bytes + 1)
    ]


def _build_search_column(spark: SparkSession, index: _NgramIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)

    @arrow_udf(_MATCH_SCHEMA)
    def wu_manber(texts: pa.Array) -> pa.Array:
        return words.map_in_chunks(broadcast_index.value.search, texts)

    return wu_manber("text")


def _merge_matches(results: DataFrame, extra_matches: DataFrame) -> DataFrame:
    array_cols = ("hit_words", "item_ids")
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in array_cols]
    matches_by_digest = aggregate_for_skew_join(extra_matches, "digest", *agg_exprs)
    merged_cols = [
        sort_array(array_union(f"found.{name}", coalesce(name, array()))).alias(name)
        for name in array_cols
    ]
    joined = results.join(
        matches_by_digest, sha2("row.text", 256) == col("digest"), "left"
    )
    return joined.select("row", struct("found.n_words", *merged_cols).alias("found"))
