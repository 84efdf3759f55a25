"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Deduplicate the `shingle_sets` output, keeping sets with enough shared shingles to have a match.
2. Apply prefix filtering: two similar sets share one of their rarest shingles, so both are assigned
   to the *region* (candidate block) of the smallest set that contains it.
3. Split regions into tiles of bounded size and search each tile with DivideSkip.
4. In regions that span several tiles, compare the sets outside the largest component with the rest
   of the region. This avoids an all-pairs comparison within a huge group of near-duplicates.
5. When counting links, skip pairs of sets close to their component's consensus set, which are
   guaranteed to match. Only the remaining sets are searched again, against their whole component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from minutegauge.llm.divide_skip import InvertedIndex, count_similar, merge_similar
from minutegauge.llm.frames import (
    integer_divide,
    aggregate_for_skew_join,
    with_component,
    with_component_min,
)
from minutegauge.llm.runtime import checkpoint_to_storage
from minutegauge.llm.shingles import shingle_sets
from minutegauge.scaling.components import connected_components
from minutegauge.sources.workspace import leaving_only_its_result

# A set with more shared shingles than this occupies multiple slots in a tile.
_SHINGLES_PER_SLOT = 2048


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_sets: int = 128
) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity.

    Returns `doc_id`, `n_shingles` and `component_id` for each (`doc_id`, `text`) row.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct
    n-grams of `shingle_words` words; a shorter text is a single shingle. Two documents are linked
    if their Jaccard similarity is at least `threshold`, and `component_id` is the smallest ID in
    the connected component. Shingles are compared by hash. `tile_sets` affects only the query plan.

    Texts that are null or have no words have no links. Duplicate rows are preserved. Rows with a
    null ID are linked as usual, and `component_id` is null only if every ID in the group is null.
    Other columns are ignored.
    """
    grouped = _group_near_duplicates(documents, shingle_words, threshold, tile_sets)
    return grouped.select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def near_duplicate_links(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_sets: int = 128
) -> DataFrame:
    """Return `near_duplicate_groups` plus `n_links`, the number of other rows directly linked.

    The count is exact, and pairs are never materialized as rows. Identical texts, including
    duplicate rows, are linked if they contain words. Very close duplicates need no comparisons at
    any group size; a loosely connected group has quadratic cost, distributed across tiles.
    """
    grouped = _group_near_duplicates(
        documents, shingle_words, threshold, tile_sets, count_links=True
    )
    component_id = col("first.doc_id").alias("component_id")
    return grouped.select("key.doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_sets: int = 128
) -> DataFrame:
    """Return the row with the smallest ID in each `near_duplicate_groups` group, unchanged.

    Duplicate rows are reduced to one. Documents without words match nothing and are kept.
    """
    grouped = _group_near_duplicates(documents, shingle_words, threshold, tile_sets)
    canonical_keys = grouped.filter(col("key") == col("first")).select("key").distinct()
    rows = documents.select(_row_key().alias("key"), struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = rows.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or reused IDs and sorts by ID, nulls last."""
    return struct(
        isnull("doc_id").alias("nameless"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


@leaving_only_its_result
def _group_near_duplicates(
    documents: DataFrame,
    width: int,
    threshold: float,
    tile_sets: int,
    count_links: bool = False,
) -> DataFrame:
    if width < 1 or tile_sets < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words and tile_sets must be positive, and threshold in (0, 1]"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(_row_key().alias("key"), col("text").alias("text"))
    rows = checkpoint_to_storage(shingle_sets(texts, width, similarity))
    sets = checkpoint_to_storage(
        rows.filter(isnotnull("shared")).drop("key").dropDuplicates(["set_id"])
    )
    rows = _with_components(rows.drop("shared"), sets, similarity, tile_sets)
    if count_links:
        rows = _with_link_counts(
            checkpoint_to_storage(rows), sets, similarity, tile_sets
        )
    return with_component_min(rows.drop("set_id"), "key")


def _with_components(
    rows: DataFrame, sets: DataFrame, similarity: Fraction, tile_sets: int
) -> DataFrame:
    members = checkpoint_to_storage(_assign_candidate_regions(sets, similarity))
    n_buckets = ceil(F.sum("places") / tile_sets).alias("parts")
    regions = checkpoint_to_storage(
        members.groupBy("region").agg(n_buckets, count("*").alias("sets"))
    )
    members = members.join(regions.filter(col("sets") > 1), "region")

    components = _merge_linked_components(
        _build_initial_tiles(members), sets, similarity
    )
    rows = with_component(rows, "set_id", components)
    if not regions.filter(col("parts") > 1).isEmpty():
        multi_tile_members = with_component(
            members.filter(col("parts") > 1), "set_id", components
        )
        unresolved = checkpoint_to_storage(
            _filter_unresolved_regions(checkpoint_to_storage(multi_tile_members))
        )
        if not unresolved.isEmpty():
            merged = _merge_linked_components(
                _build_remaining_tiles(unresolved, tile_sets), sets, similarity
            )
            rows = with_component(rows, "component", merged)
    return rows


def _assign_candidate_regions(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return (`region`, `set_id`, `places`) rows such that any two similar sets share a region.

    The overlap of two sets is bounded by each one's suffix length from their rarest common shingle.
    """
    numer, denom = similarity.as_integer_ratio()
    size = col("n_shingles")
    n_shared = F.size("shared").cast("long")
    prefix = F.slice(
        "shared", 1, (n_shared - integer_divide(size * numer - 1, denom)).cast("int")
    )
    postings = sets.select(
        "set_id",
        size,
        n_shared.alias("n_shared"),
        posexplode(prefix).alias("position", "shingle"),
    )

    def can_match(smaller_size: Column) -> Column:
        suffix_len = col("n_shared") - col("position")
        return (size >= smaller_size) & (
            suffix_len * (numer + denom) >= (size + smaller_size) * numer
        )

    smallest = F.min(when(can_match(size), struct(size, "set_id"))).alias("smallest")
    shingle_stats = aggregate_for_skew_join(
        postings, "shingle", smallest, count("*").alias("holders")
    )
    return (
        postings.join(shingle_stats.filter(col("holders") > 1), "shingle")
        .filter(can_match(col("smallest.n_shingles")))
        .select(
            col("smallest.set_id").alias("region"),
            "set_id",
            ceil(col("n_shared") / _SHINGLES_PER_SLOT).alias("places"),
        )
        .distinct()
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each region's sets into tiles, replicating about 1/8 to a second to connect tiles."""
    primary, secondary = (
        pmod(xxhash64("region", "set_id", lit(salt)), "parts") for salt in (0, 1)
    )
    is_replicated = (pmod(xxhash64("set_id"), 8) == 0) & (primary != secondary)
    tiles = when(is_replicated, array(primary, secondary)).otherwise(array(primary))
    return members.select(
        "region",
        explode(tiles).alias("tile"),
        "set_id",
        col("set_id").alias("component"),
    )


def _filter_unresolved_regions(members: DataFrame) -> DataFrame:
    """Keep members of multi-component regions, rekeying each region by its largest component."""
    component_sizes = members.groupBy("region", "component").agg(
        F.sum("places").alias("places")
    )
    largest = F.max(struct("places", "component"))["component"].alias("largest")
    regions = aggregate_for_skew_join(
        component_sizes, "region", largest, count("*").alias("groups")
    )
    return (
        members.join(regions.filter(col("groups") > 1), "region")
        .select(col("largest").alias("region"), "set_id", "component", "places")
        .distinct()
    )


def _build_remaining_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Build a tile per pair of a region's buckets, unless both are in its largest component."""
    paired = _assign_pairwise_tiles(
        members, col("component") == col("region"), tile_sets
    )
    cross_bucket = paired.filter(col("part") != col("partner"))
    return cross_bucket.select("region", "tile", "set_id", "component")


def _assign_pairwise_tiles(
    members: DataFrame, is_inner: Column, tile_sets: int
) -> DataFrame:
    """Assign members a `tile` per (`part`, `partner`) bucket pair, skipping inner-inner pairs."""
    bucket_counts = aggregate_for_skew_join(
        members,
        "region",
        ceil(F.sum(when(~is_inner, col("places"))) / tile_sets).alias("outer"),
        ceil(F.sum(when(is_inner, col("places"))) / tile_sets).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = zeroifnull("inner")
    set_hash = xxhash64("set_id")
    bucket = when(is_inner, n_outer + pmod(set_hash, n_inner)).otherwise(
        pmod(set_hash, n_outer)
    )
    partners = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile = least(bucket, "partner") * (n_outer + n_inner) + greatest(bucket, "partner")
    return (
        members.join(bucket_counts.filter(n_outer > 0), "region")
        .withColumn("partner", explode(partners))
        .withColumns({"part": bucket, "tile": tile})
    )


def _build_tile_index(tile: pa.Table) -> tuple[pa.Table, InvertedIndex]:
    """Return the tile sorted by ascending set size, along with its inverted index."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
    shared = tile["shared"].combine_chunks()
    return tile, InvertedIndex(shared.flatten().to_numpy(), shared.offsets.to_numpy())


def _merge_linked_components(
    tiles: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Search each tile for similar sets and merge the components they connect."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile, index = _build_tile_index(tile)
        components = tile["component"].combine_chunks().dictionary_encode()
        old_labels = components.indices.to_numpy()
        ids = components.dictionary
        new_labels = merge_similar(
            index, tile["n_shingles"].to_pylist(), old_labels, similarity
        )
        changed = old_labels != new_labels
        return pa.table(
            {"a": ids.take(old_labels[changed]), "b": ids.take(new_labels[changed])}
        )

    by_tile = tiles.join(sets, "set_id").groupBy("region", "tile")
    return connected_components(
        by_tile.applyInArrow(find_spanning_edges, "a binary, b binary")
    )


def _with_link_counts(
    rows: DataFrame, sets: DataFrame, similarity: Fraction, tile_sets: int
) -> DataFrame:
    """Add `n_links`. Links never cross components, so each component is treated as one region."""
    copy_count = col("copies")
    is_inner = col("inside")
    by_set = rows.dropna(subset="set_id").groupBy(
        col("component").alias("region"), "set_id"
    )
    nodes = checkpoint_to_storage(by_set.agg(count("*").alias("copies")))
    members = checkpoint_to_storage(
        _split_by_consensus_distance(nodes, sets, similarity)
    )
    inner_sets = members.filter(is_inner)
    inner_sets = inner_sets.join(
        aggregate_for_skew_join(
            inner_sets, "region", F.sum(copy_count).alias("close_copies")
        ),
        "region",
    )
    link_counts = (
        _counted(_assign_pairwise_tiles(members, is_inner, tile_sets), sets, similarity)
        .union(inner_sets.select("set_id", col("close_copies") - copy_count))
        .union(nodes.filter(copy_count > 1).select("set_id", copy_count - 1))
    )
    degrees = aggregate_for_skew_join(
        link_counts, "set_id", F.sum("links").alias("n_links")
    )
    return rows.join(degrees, "set_id", "left").fillna({"n_links": 0})


def _split_by_consensus_distance(
    nodes: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return members of multi-set regions with an `inside` flag; flagged sets all match each other.

    Two sets match at similarity t if their symmetric difference is at most (1 - t) / (1 + t) of
    their summed sizes. By the triangle inequality, this holds if each differs from a third set by
    at most that fraction of its own size. The third set is the region's *consensus*: the shingles
    present in a majority of its sets.
    """
    numer, denom = similarity.as_integer_ratio()
    regions = aggregate_for_skew_join(nodes, "region", count("*").alias("sets"))
    members = checkpoint_to_storage(
        nodes.join(regions.filter(col("sets") > 1), "region").join(sets, "set_id")
    )
    postings = members.select(
        "region", "sets", "set_id", explode("shared").alias("shingle")
    )
    shingle_counts = postings.groupBy("region", "sets", "shingle").count()
    consensus = checkpoint_to_storage(
        shingle_counts.filter(col("count") * 2 > col("sets")).drop("sets", "count")
    )
    overlap = postings.join(consensus, ["region", "shingle"], "left_semi")

    size = col("n_shingles")
    distance = size + zeroifnull("common") - 2 * zeroifnull("agreed")
    n_slots = ceil(F.size("shared") / _SHINGLES_PER_SLOT).alias("places")
    return (
        members.select("region", "set_id", "copies", size, n_slots)
        .join(
            overlap.groupBy("set_id").agg(count("*").alias("agreed")), "set_id", "left"
        )
        .join(
            aggregate_for_skew_join(consensus, "region", count("*").alias("common")),
            "region",
            "left",
        )
        .withColumn("inside", distance * (denom + numer) <= size * (denom - numer))
    )


def _counted(tiles: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Count the `links` from each linked `set_id` to its partner bucket, per tile."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        tile, index = _build_tile_index(tile)
        is_self_join = tile["part"][0] == tile["partner"][0]
        labels = np.arange(len(tile)) if is_self_join else tile["part"].to_numpy()
        sizes = tile["n_shingles"].to_pylist()
        copy_counts = tile["copies"].to_numpy()
        link_counts = count_similar(index, sizes, labels, copy_counts, similarity)
        return pa.table({"set_id": tile["set_id"], "links": link_counts}).filter(
            link_counts > 0
        )

    assignments = tiles.select("region", "tile", "part", "partner", "set_id", "copies")
    by_tile = assignments.join(sets, "set_id").groupBy("region", "tile")
    return by_tile.applyInArrow(count_tile_links, "set_id binary, links long")
