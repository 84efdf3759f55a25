"""Pack documents into training sequences with little padding and few splits.

Spark counts the pieces by length, `solve_cutting_stock` chooses patterns for that histogram, and
each piece is assigned to a pattern slot by its rank within its length bucket.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
)

from minutegauge.llm.cutting_stock import Pattern, solve_cutting_stock, bucket_lengths
from minutegauge.llm.frames import (
    nested_literal,
    constant_table,
    integer_divide,
    with_running_offset,
)
from minutegauge.llm.runtime import checkpoint_to_storage
from minutegauge.llm.tokens import END_OF_DOCUMENT, ID, default_tokenizer, token_pieces

_MAX_LENGTH_BUCKETS = 192


@dataclass(frozen=True)
class _PackingPlan:
    longest_piece: int
    classes: dict[int, int]
    patterns: list[Pattern]

    @property
    def sequences(self) -> int:
        return sum(pattern.repeats for pattern in self.patterns)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    sequence_length: int = 2048,
    max_padding: float = 0.01,
    end_id: int = END_OF_DOCUMENT,
    carried: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents and assign the resulting pieces to fixed-length sequences.

    Returns one row per piece: `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and
    `offset`. Empty input gives an empty result.

    See `token_pieces` for tokenization and the handling of nulls and duplicate rows. Each token
    belongs to exactly one piece. Sequences are numbered from 0, and their pieces are contiguous.
    A document is split only where it exceeds `sequence_length`, unless total padding would exceed
    the `max_padding` fraction plus one sequence, in which case shorter pieces are used.

    The layout is computed from lengths alone, and a single join adds the token ids. `carried`
    transforms `ids` before that join, so a caller that needs only a digest avoids shuffling them.
    """
    if sequence_length < 1 or not 0 <= max_padding <= 1:
        raise ValueError("sequence_length must be positive, and max_padding in [0, 1]")
    tokenizer_file = tokenizer_file or default_tokenizer()
    pieces = _assign_piece_ids(
        token_pieces(documents, tokenizer_file, sequence_length, end_id=end_id)
    )
    plan = _choose_packing_plan(
        dict(pieces.groupBy("length").count().collect()), sequence_length, max_padding
    )
    if plan.longest_piece < sequence_length:
        pieces = _assign_piece_ids(_split_pieces(pieces, plan.longest_piece))
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("class"), "running_offset"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    layout_df = _assign_sequences(pieces.drop("ids"), plan).withColumn("offset", offset)
    # Use a shuffle hash join with the layout as the build side to avoid sorting the token ids.
    payload_df = pieces.select("piece", carried(col("ids")).alias("ids"))
    return payload_df.join(layout_df.hint("shuffle_hash"), "piece").select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `doc_ids`, padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID.itemsize, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            rpad(concatenated_ids, sequence_length * ID.itemsize, padding).alias("ids"),
        )
    )


def _assign_piece_ids(pieces: DataFrame) -> DataFrame:
    """Add a unique `piece` id and checkpoint the result so the ids are stable across reads."""
    return checkpoint_to_storage(
        pieces.withColumn("piece", monotonically_increasing_id())
    )


def _choose_packing_plan(
    histogram: dict[int, int], capacity: int, max_padding: float
) -> _PackingPlan:
    """Halve the piece length limit until a plan meets `max_padding`. A limit of 1 always does."""
    total_tokens = sum(length * count for length, count in histogram.items())
    max_length = capacity
    while True:
        split_histogram = Counter()
        for length, count in histogram.items():
            split_histogram[max_length] += length // max_length * count
            split_histogram[length % max_length] += count
        del split_histogram[0]
        buckets = bucket_lengths(+split_histogram, _MAX_LENGTH_BUCKETS)
        plan = _PackingPlan(max_length, buckets, solve_cutting_stock(buckets, capacity))
        if (
            max_length == 1
            or (plan.sequences - 1) * capacity * (1 - max_padding) <= total_tokens
        ):
            return plan
        max_length //= 2


def _split_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    offsets = sequence(lit(0), col("length").cast("int") - 1, lit(max_length))
    offset = col("skip")
    return pieces.withColumn("skip", explode(offsets)).select(
        "doc_id",
        (col("start") + offset).alias("start"),
        least(col("length") - offset, lit(max_length)).alias("length"),
        "doc_tokens",
        substring("ids", offset * ID.itemsize + 1, max_length * ID.itemsize).alias(
            "ids"
        ),
    )


def _assign_sequences(pieces: DataFrame, plan: _PackingPlan) -> DataFrame:
    """Add `sequence_id`. Each pattern takes the next rank range of every length bucket it uses."""
    buckets = sorted(plan.classes)
    bucket_by_length = [
        buckets[bisect_left(buckets, n)] for n in range(max(buckets, default=-1) + 1)
    ]
    bucketed_df = pieces.withColumn(
        "class", nested_literal(bucket_by_length, "array<int>")[col("length")]
    )
    key_columns = ["doc_id", "start", "doc_tokens"]
    num_pieces = sum(plan.classes.values())
    ranked_df = with_running_offset(
        bucketed_df, lit(1), ["class"], key_columns, num_pieces
    )

    rank_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in plan.patterns:
        for length, slots in pattern.counts.items():
            allocation = {
                "class": length,
                "places": slots,
                "first_sequence": first_sequence,
            }
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + slots * pattern.repeats,
            )
            rank_ranges.append(
                allocation | {"first_rank": first_rank, "end_rank": next_rank[length]}
            )
        first_sequence += pattern.repeats
    # Safe to broadcast: there are at most a few patterns per bucket, regardless of corpus size.
    schema = (
        "class int, places int, first_sequence long, first_rank long, end_rank long"
    )
    rank_ranges = broadcast(constant_table(pieces.sparkSession, rank_ranges, schema))

    rank = col("running_offset")
    sequence_id = col("first_sequence") + integer_divide(
        rank - col("first_rank"), col("places")
    )
    in_range = (rank >= col("first_rank")) & (rank < col("end_rank"))
    return (
        ranked_df.join(rank_ranges, "class")
        .filter(in_range)
        .withColumn("sequence_id", sequence_id)
    )
