"""Group near-duplicate embeddings using multi-index candidates and exact cosine verification.

Each distinct vector is indexed in one grid cell, its *home* cell. As a query it also probes the
nearest cells that have a higher ID, so each pair is counted at most once. Cells in the same grid
row are shuffled together as a *strip*. Oversized strips are split into tiles, which return link
counts and a spanning forest instead of the matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from minutegauge.llm.frames import (
    integer_divide,
    aggregate_for_skew_join,
    with_component,
    with_component_min,
)
from minutegauge.llm.multi_index import MultiIndex, fit_index
from minutegauge.llm.runtime import prepare_workers, checkpoint_to_storage
from minutegauge.scaling.components import connected_components
from minutegauge.sources.workspace import leaving_only_its_result

_VECTORS_PER_CELL = 64
_SAMPLES_PER_CENTRE = 8
_COSINE_BATCH_SIZE = 1 << 20


@leaving_only_its_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    target_recall: float = 0.99,
    sample_values: int = 1 << 22,
    tile_vectors: int = 4096,
) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows are linked if the index finds the pair and their double-precision cosine similarity is
    at least `threshold`. Recall is about `target_recall` at the threshold, higher for closer pairs,
    and 1 for identical vectors. `component_id` is the smallest ID in the connected component, and
    `kept` is true if that is the row's own ID. The index is fitted on a sample of at most
    `sample_values` scalars but covers every vector. `tile_vectors` affects only the query plan.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are preserved and linked to
    each other. Rows with a null ID are linked as usual. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be in (0, 1]")
    prepare_workers(embeddings.sparkSession)
    hashed = embeddings.select(
        "vec_id", "embedding", _embedding_digest(col("embedding")).alias("node")
    )
    agg_exprs = [first("embedding").alias("embedding"), count("*").alias("copies")]
    nodes = checkpoint_to_storage(
        hashed.filter(isnotnull("node")).groupBy("node").agg(*agg_exprs)
    )

    n_nodes = nodes.count()
    index = _build_index(nodes, n_nodes, sample_values, threshold, target_recall)
    tiles = _assign_tiles(
        checkpoint_to_storage(_with_cells(nodes, index)),
        index.side,
        n_nodes,
        tile_vectors,
    )
    matches = checkpoint_to_storage(_verify_candidates(tiles, threshold))

    duplicate_links = nodes.select("node", (col("copies") - 1).alias("links"))
    link_counts = (
        matches.select("node", "links").union(duplicate_links).filter(col("links") > 0)
    )
    degrees = aggregate_for_skew_join(
        link_counts, "node", F.sum("links").alias("n_links")
    )
    components = connected_components(matches.select("node", "root").toDF("a", "b"))
    labelled = with_component(
        hashed.drop("embedding").join(degrees, "node", "left"), "node", components
    )
    return with_component_min(labelled.drop("node"), "vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        col("first").alias("component_id"),
        col("vec_id").eqNullSafe(col("first")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.95,
    sample_rows: int = 2000,
) -> float:
    """Estimate the link recall of `results` against brute force, or return 1 if no links exist.

    At most `sample_rows` vectors, sampled by hash, are broadcast and compared with all rows. Every
    sampled vector with a true link has equal weight, so one large group cannot hide missed pairs.
    """
    prepare_workers(embeddings.sparkSession)
    is_valid = isnotnull(_embedding_digest(col("embedding")))
    valid_df = embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding"
    )
    sample = valid_df.dropna().orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    broadcast_sample = embeddings.sparkSession.sparkContext.broadcast(
        sample.combine_chunks()
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_sample.value["embedding"].combine_chunks()
        queries_by_dim = {
            m.shape[1]: (rows, _l2_normalize(m))
            for rows, m in _matrices_by_dimension(queries)
        }
        counts = np.zeros(len(queries), np.int64)
        for _, matrix in (
            group
            for batch in batches
            for group in _matrices_by_dimension(batch["embedding"])
        ):
            rows, unit_vectors = queries_by_dim.get(matrix.shape[1], ([], matrix[:0]))
            for block in np.array_split(
                matrix, len(matrix) * len(rows) // _COSINE_BATCH_SIZE + 1
            ):
                counts[rows] += np.sum(
                    unit_vectors @ _l2_normalize(block).T >= threshold, axis=1
                )
        yield pa.record_batch(
            {"vec_id": broadcast_sample.value["vec_id"].to_numpy(), "close": counts}
        )

    partial_counts = valid_df.mapInArrow(count_matches, "vec_id long, close long")
    ground_truth = partial_counts.groupBy("vec_id").agg(
        (F.sum("close") - 1).alias("true_links")
    )
    vector_recall = try_divide("n_links", "true_links")
    (recall,) = ground_truth.join(results, "vec_id").agg(avg(vector_recall)).first()
    return 1.0 if recall is None else recall


def _matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for each nonzero vector dimension. Null elements become NaN."""
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        values = vectors.take(rows).flatten().to_numpy(zero_copy_only=False)
        yield rows, values.astype(np.float64).reshape(len(rows), dim)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Avoid overflow when squaring.
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _embedding_digest(embedding: Column) -> Column:
    """Return a 128-bit digest of each finite, nonzero vector, and null for any other."""

    @arrow_udf("binary")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        digests = [None] * len(vectors)
        for rows, matrix in _matrices_by_dimension(vectors):
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            for row, vector in zip(rows[is_valid], matrix[is_valid]):
                digests[row] = xxhash.xxh3_128_digest(vector)
        return pa.array(digests, pa.binary())

    return hash_vectors(embedding)


def _build_index(
    nodes: DataFrame,
    n_nodes: int,
    sample_values: int,
    threshold: float,
    target_recall: float,
) -> MultiIndex:
    """Fit an index on the most common dimension; others are truncated or padded for cell lookup."""
    if not n_nodes:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))
    dim_counts = nodes.groupBy(size("embedding").alias("length")).count()
    n_available, dim = dim_counts.agg(F.max(struct("count", "length"))).first()[0]
    grid_side = math.ceil(math.sqrt(n_nodes / _VECTORS_PER_CELL))
    sample_size = min(max(sample_values // dim, 1), 4096 + 64 * grid_side)
    hash_bucket = pmod(xxhash64("node"), n_available)
    oversampled = nodes.filter(
        (size("embedding") == dim) & (hash_bucket < sample_size + 32)
    )
    sample = (
        oversampled.orderBy("node").limit(sample_size).select("embedding").toArrow()
    )
    ((_, matrix),) = _matrices_by_dimension(sample["embedding"].combine_chunks())
    grid_side = max(min(grid_side, len(matrix) // _SAMPLES_PER_CENTRE), 1)
    return fit_index(_l2_normalize(matrix), grid_side, threshold, target_recall)


def _with_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add `cells`: the vector's home cell, followed by the other cells it probes."""
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    @arrow_udf("array<int>")
    def probe(vectors: pa.Array) -> pa.Array:
        cell_lists = [None] * len(vectors)
        for rows, matrix in _matrices_by_dimension(vectors):
            for row, cells in zip(
                rows, broadcast_index.value.nearest_cells(_l2_normalize(matrix))
            ):
                cell_lists[row] = cells[cells >= cells[0]]
        return pa.array(cell_lists, pa.list_(pa.int32()))

    return nodes.withColumn("cells", probe("embedding"))


def _assign_tiles(
    nodes: DataFrame, grid_side: int, n_nodes: int, tile_vectors: int
) -> DataFrame:
    """Replicate each vector to every tile where it is indexed (`home`) or has `cells` to probe."""
    strips_per_row = min(
        math.ceil(2 * n_nodes / (grid_side * tile_vectors)) or 1, grid_side
    )

    def get_strip(cell: Column) -> Column:
        strip_offset = (
            integer_divide(cell, grid_side) * strips_per_row
            + cell % grid_side % strips_per_row
        )
        return (
            size("embedding").cast("long") * grid_side * strips_per_row + strip_offset
        )

    home_cell = col("cells")[0]
    strip = col("strip")
    exploded = nodes.withColumn(
        "strip", explode(array_distinct(transform("cells", get_strip)))
    )
    exploded = exploded.withColumns(
        {
            "home": when(get_strip(home_cell) == strip, home_cell),
            "cells": F.filter("cells", lambda cell: get_strip(cell) == strip),
        }
    )
    bucket_counts = aggregate_for_skew_join(
        exploded,
        "strip",
        ceil(count("home") / tile_vectors).alias("resident_parts"),
        ceil(count("*") / (4 * tile_vectors)).alias("visitor_parts"),
    )
    n_index_buckets = col("resident_parts")
    n_query_buckets = col("visitor_parts")
    index_bucket = pmod(xxhash64("node", lit(0)), n_index_buckets)
    query_bucket = pmod(xxhash64("node", lit(1)), n_query_buckets)
    query_tiles = transform(
        sequence(lit(0), n_index_buckets - 1),
        lambda i: i * n_query_buckets + query_bucket,
    )
    index_tiles = transform(
        sequence(lit(0), n_query_buckets - 1),
        lambda q: index_bucket * n_query_buckets + q,
    )
    tiles = when(isnull("home"), query_tiles).otherwise(
        array_union(query_tiles, index_tiles)
    )
    return (
        exploded.join(bucket_counts.filter(n_index_buckets > 0), "strip")
        .withColumn("tile", explode(tiles))
        .select(
            *("strip", "tile", "node", "embedding", "copies"),
            when(
                integer_divide(col("tile"), n_query_buckets) == index_bucket,
                col("home"),
            ).alias("home"),
            when(col("tile") % n_query_buckets == query_bucket, col("cells")).alias(
                "cells"
            ),
            col("home").alias("own_cell"),
        )
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count (`links`) and spanning tree `root` of each linked `node`, per tile."""

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for query_rows, index_rows in _find_similar_pairs(tile, threshold):
            np.add.at(link_counts, query_rows, copy_counts[index_rows])
            np.add.at(link_counts, index_rows, copy_counts[query_rows])
            roots = _union_roots(roots, query_rows, index_rows)
        linked = np.flatnonzero(link_counts)
        node_ids = tile["node"]
        return pa.table(
            {
                "node": node_ids.take(linked),
                "links": link_counts[linked],
                "root": node_ids.take(roots[linked]),
            }
        )

    by_tile = tiles.groupBy("strip", "tile")
    return by_tile.applyInArrow(verify, "node binary, links long, root binary")


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching (query, indexed) vector pairs in bounded batches."""
    ((_, matrix),) = _matrices_by_dimension(tile["embedding"].chunk(0))
    unit_vectors = _l2_normalize(matrix)
    cells = tile["cells"].chunk(0)
    home_cells, own_cells = (
        tile[name].fill_null(-1).to_numpy() for name in ("home", "own_cell")
    )
    probe_cells = cells.flatten().to_numpy()
    probe_rows = cells.value_parent_indices().to_numpy()
    for cell in np.intersect1d(home_cells, probe_cells):
        index_rows = np.flatnonzero(home_cells == cell)
        all_query_rows = probe_rows[probe_cells == cell]
        n_batches = len(index_rows) * len(all_query_rows) // _COSINE_BATCH_SIZE + 1
        for query_rows in np.array_split(all_query_rows, n_batches):
            q, i = np.nonzero(
                unit_vectors[query_rows] @ unit_vectors[index_rows].T >= threshold
            )
            # Pairs that share a home cell match in both directions; keep only the first.
            keep = (own_cells[query_rows[q]] != cell) | (query_rows[q] < index_rows[i])
            if keep.any():
                yield query_rows[q[keep]], index_rows[i[keep]]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges (`a`, `b`). Each component's root is its smallest row index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
