"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013.
Every step over documents or links is a DataFrame join or aggregate in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    max_by,
    pmod,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from minutegauge.llm.frames import (
    nested_literal,
    integer_divide,
    aggregate_for_skew_join,
    with_running_offset,
)
from minutegauge.llm.quotas import MoveRequest, approve_moves, balanced_split_points
from minutegauge.llm.runtime import checkpoint_to_storage
from minutegauge.sources.workspace import leaving_only_its_result

MAX_SHARDS = 1024

# Row budget for move requests grouped by source, target and priority (minimum one per shard pair).
_MOVE_REQUEST_ROWS = 1 << 15


@leaving_only_its_result
def shard_documents(
    documents: DataFrame,
    links: DataFrame | None = None,
    *,
    shards: int = 16,
    slack: float = 0.005,
) -> DataFrame:
    """Shard (`doc_id`, `text`) rows, returning `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 byte length plus one, treating null as empty. `slot` is the row's
    zero-based position in its shard, in shuffled order. `links` contains id pairs (`a`, `b`); by
    default each document is linked to the lowest id with the same text.

    Linked documents start evenly distributed. As long as the edge cut shrinks, they move to the
    shard with most of their neighbours, provided no shard deviates from the mean size by more
    than the fraction `slack`. A group that fills a shard is therefore split. Unlinked documents
    are then assigned to balance the shards, small ones last. With few documents, shard sizes may
    differ by one additional document.

    Rows with the same id, including null, share a shard but get separate slots. Links to unknown
    or null ids are ignored, as are other columns. The result is independent of input partitioning.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    text_bytes = coalesce("text", lit("")).cast("binary")
    fingerprints = checkpoint_to_storage(
        documents.select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("text_hash"),
        )
    )
    edges = checkpoint_to_storage(
        _symmetrize_edges(
            _exact_duplicate_edges(fingerprints) if links is None else links
        )
    )
    degrees = edges.groupBy(col("a").alias("doc_id")).agg(count("*").alias("degree"))
    sizes = fingerprints.groupBy("doc_id").agg(F.sum("size").alias("size"))
    nodes = checkpoint_to_storage(sizes.join(degrees, "doc_id", "left"))
    total_bytes, n_nodes = nodes.agg(
        coalesce(F.sum("size"), lit(0)), count("*")
    ).first()

    linked, loads = _assign_balanced_shards(
        nodes.filter(isnotnull("degree")), [0] * shards
    )
    linked, loads = _propagate_labels(linked, edges, loads, total_bytes, slack)
    unlinked = nodes.filter(isnull("degree"))
    is_large = col("size") > total_bytes / max(n_nodes, 1)
    large_nodes, loads = _assign_balanced_shards(unlinked.filter(is_large), loads)
    small_nodes, _ = _assign_balanced_shards(unlinked.filter(~is_large), loads)

    assignments = linked.unionByName(large_nodes).unionByName(small_nodes)
    assignments = assignments.select(col("doc_id").alias("node"), "shard")
    sharded = checkpoint_to_storage(
        fingerprints.drop("text_hash").join(
            assignments, col("doc_id").eqNullSafe(col("node"))
        )
    )
    numbered = with_running_offset(
        sharded, lit(1), ["shard"], ["text_crc32", "doc_id"], n_nodes
    )
    slot = col("running_offset").alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot)


def _exact_duplicate_edges(fingerprints: DataFrame) -> DataFrame:
    """Build a star graph for each group of texts matching on size and two independent hashes."""
    texts = fingerprints.select(
        "doc_id", struct("size", "text_crc32", "text_hash").alias("text")
    )
    groups = aggregate_for_skew_join(
        texts, "text", F.min("doc_id").alias("b"), count("*").alias("copies")
    )
    return texts.join(groups.filter(col("copies") > 1), "text").withColumnRenamed(
        "doc_id", "a"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = links.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    return edges.filter(col("a") != col("b")).distinct()


def _assign_balanced_shards(
    nodes: DataFrame, loads: list[int]
) -> tuple[DataFrame, list[int]]:
    """Assign each node a `shard` to balance `loads`, and return the nodes and updated loads."""
    added_bytes, n_nodes = nodes.agg(
        coalesce(F.sum("size"), lit(0)), count("*")
    ).first()
    with_offsets = with_running_offset(nodes, col("size"), [], ["doc_id"], n_nodes)
    midpoint = col("running_offset") + integer_divide(col("size"), 2)
    split_points = nested_literal(
        balanced_split_points(loads, added_bytes), "array<long>"
    )
    shard = size(F.filter(split_points, lambda point: point <= midpoint))
    assigned = checkpoint_to_storage(
        with_offsets.select(*nodes.columns, shard.alias("shard"))
    )
    added_loads = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return assigned, [
        load + added_loads.get(shard, 0) for shard, load in enumerate(loads)
    ]


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, loads: list[int], total_bytes: int, slack: float
) -> tuple[DataFrame, list[int]]:
    """Reassign nodes until convergence, or until two iterations give no net drop in edge cut."""
    shards, cut_history = len(loads), []
    max_load = (1 + slack) * total_bytes / shards
    # Relax the lower bound by the size of the unlinked documents, which can fill the gap later.
    min_load = (1 - slack) * total_bytes / shards - (total_bytes - sum(loads))
    n_priorities = max(_MOVE_REQUEST_ROWS // shards**2, 1)
    while True:
        with_requests = checkpoint_to_storage(
            _with_move_requests(nodes, edges, len(cut_history), n_priorities)
        )
        agg_exprs = F.sum("size"), F.sum("cut_links").alias("cut_links")
        totals = (
            with_requests.groupBy("priority", "shard", "target")
            .agg(*agg_exprs)
            .collect()
        )
        cut_history.append(sum(row.cut_links for row in totals))
        has_stalled = len(cut_history) > 2 and cut_history[-1] >= cut_history[-3]
        if has_stalled or all(row.target == row.shard for row in totals):
            return nodes, loads

        requests = [MoveRequest(*row[:4]) for row in totals if row.priority is not None]
        approved, loads = approve_moves(requests, loads, min_load, max_load)
        cutoffs = [n_priorities] * shards**2
        for request in sorted(approved, reverse=True):
            cutoffs[request.source * shards + request.target] = request.priority
        cutoff = nested_literal(cutoffs, "array<int>")[
            col("shard") * shards + col("target")
        ]
        new_shard = when(col("priority") >= cutoff, col("target")).otherwise(
            col("shard")
        )
        nodes = with_requests.withColumn("shard", new_shard).select(*nodes.columns)


def _with_move_requests(
    nodes: DataFrame, edges: DataFrame, iteration: int, n_priorities: int
) -> DataFrame:
    """Add `target` (the shard with most neighbours) and the move's `priority` (null if no move).

    Moving all neighbours at once would only swap their shards. On even iterations, nodes that
    outrank their neighbours by degree cannot move. On odd iterations, those nodes and half of the
    others can.
    """
    rank = struct("degree", xxhash64("doc_id").alias("draw"))
    neighbours = nodes.select(col("doc_id").alias("b"), "shard", rank.alias("rank"))
    neighbour_votes = (
        edges.join(neighbours, "b")
        .groupBy(col("a").alias("doc_id"), "shard")
        .agg(count("*").alias("votes"), F.max("rank").alias("rank"))
        .groupBy("doc_id")
        .agg(
            map_from_entries(collect_list(struct("shard", "votes"))).alias("votes"),
            max_by("shard", struct("votes", xxhash64("doc_id", "shard"))).alias(
                "favourite"
            ),
            F.max("rank").alias("best_rank"),
        )
    )
    votes = col("votes")
    internal_degree = coalesce(votes[col("shard")], lit(0))
    gain = votes[col("favourite")] - internal_degree
    is_local_max = rank > col("best_rank")
    random_value = _uniform_hash("doc_id", iteration)
    can_move = (is_local_max | (random_value < 0.5)) if iteration % 2 else ~is_local_max
    # Links gained per byte, from 2^-24 to 1, on a logarithmic scale with ties broken at random.
    log_gain = greatest(least(floor(log2(gain / col("size"))), lit(-1)), lit(-24))
    priority = floor((log_gain + 24 + _uniform_hash("doc_id", -1)) / 24 * n_priorities)
    return nodes.join(neighbour_votes, "doc_id", "left").select(
        *nodes.columns,
        (col("degree") - internal_degree).alias("cut_links"),
        when(gain > 0, col("favourite")).otherwise(col("shard")).alias("target"),
        when((gain > 0) & can_move, priority).alias("priority"),
    )


def _uniform_hash(column: str, seed: int) -> Column:
    return pmod(xxhash64(column, lit(seed)), 1 << 30) / (1 << 30)
