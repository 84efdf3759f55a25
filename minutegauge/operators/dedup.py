"""Deduplication by event id for feeds with at-least-once delivery.

Inputs must be cleaned events, so an invalid row never displaces a valid duplicate. Deduplication
uses an aggregate, so a hot key such as a shared placeholder id is reduced before the shuffle.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros

from minutegauge.functions.measures import measures
from minutegauge.functions.times import floor_time
from minutegauge.operators.metrics import minute_totals
from minutegauge.schemas import (
    EVENT_FIELDS,
    INGESTED_EVENTS,
    METRIC_KEY,
    OPTIONAL_FIELDS,
    STRING,
)
from minutegauge.session import SORTABLE_BYTES, limit_input_split_size
from minutegauge.sources.files import input_bytes

# Columns needed to rebuild `dedup_rank_struct`. The struct and its flags would inflate the shuffle.
_SHUFFLE_COLUMNS = (*EVENT_FIELDS, "extracted_ts", "event_time")

# A quarter of the maximum sort size is close to Spark's 64 MB advisory partition size.
_PARTITIONS_PER_SORT = 4


def dedup_rank_struct(latest_wins: bool = False) -> Column:
    """Build an event struct whose minimum is the earliest ingested, or the latest if `latest_wins`.

    Ties within a load are broken by field values, nulls last, so row order never matters.
    """
    ingested_micros = unix_micros("extracted_ts")
    sort_keys = [(-ingested_micros).alias("recency")] if latest_wins else []
    sort_keys += ["extracted_ts", "timestamp", "service", "event_type"]
    for name in OPTIONAL_FIELDS:
        sort_keys += [col(name).isNull().alias(f"no_{name}"), name]
    return struct(*sort_keys, "event_time")


def unpack_deduplicated_events(rows: DataFrame) -> DataFrame:
    """Rebuild events from `event_id` and `winner`, the minimum `dedup_rank_struct` for that id."""
    events = rows.select("event_id", "winner.*").withColumn(
        "event_ts", floor_time("event_time")
    )
    return events.select(*INGESTED_EVENTS.names)


def deduplicate(events: DataFrame, latest_wins: bool = False) -> DataFrame:
    """Keep the earliest ingested row per event id, or the latest if `latest_wins` (for corrections).

    The aggregate sorts each task's entire input. Files too large for one sort are deduplicated
    map-side and repartitioned first, so sort size does not grow with split or row group size.
    """
    limit_input_split_size(events.sparkSession)
    rank_struct = dedup_rank_struct(latest_wins)
    num_sorts = ceil(input_bytes(events) / SORTABLE_BYTES)
    if num_sorts > 1:
        partial_dedup_df = deduplicate_map_side(
            events.select("event_id", rank_struct.alias("copy"))
        )
        events = _repartition_by_id(
            partial_dedup_df.select("event_id", "copy.*").select(*_SHUFFLE_COLUMNS),
            num_sorts,
        )
    return unpack_deduplicated_events(
        events.groupBy("event_id").agg(F.min(rank_struct).alias("winner"))
    )


def deduplicate_map_side(ranked_df: DataFrame) -> DataFrame:
    """Partially deduplicate by keeping the minimum `copy` per `event_id` in each Arrow batch.

    The top-ranked row of a duplicated id is carried over to the next batch, so an id that recurs
    in consecutive batches is emitted once. The carryover never exceeds the batch's row count.
    """

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.Table.from_batches([*carryover, batch]).combine_chunks()
            flat_rows = rows.flatten()
            # Match Spark's struct ordering: field by field, nulls first.
            sort_keys = [(name, "ascending") for name in flat_rows.column_names]
            sort_indices = pc.sort_indices(
                flat_rows, sort_keys, null_placement="at_start"
            ).to_numpy()
            sorted_ids = rows["event_id"].take(sort_indices).combine_chunks()
            run_ends = pc.run_end_encode(sorted_ids).run_ends.to_numpy()
            run_lengths = np.diff(run_ends, prepend=0)
            min_indices = sort_indices[run_ends - run_lengths]
            # Keep input order: adjacent rows have similar timestamps, which aids shuffle compression.
            yield from rows.take(np.sort(min_indices[run_lengths == 1])).to_batches()
            carryover = rows.take(min_indices[run_lengths > 1]).to_batches()
        yield from carryover

    return ranked_df.mapInArrow(deduplicate_partition, ranked_df.schema)


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return duplicated event ids. Exact duplicates have one variant; conflicting ones have more."""
    variants = events.groupBy(
        "event_id", "event_time", "service", "event_type", *OPTIONAL_FIELDS
    ).agg(
        count("*").alias("copies"),
        F.min("extracted_ts").alias("first_ingested"),
        F.max("extracted_ts").alias("last_ingested"),
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .filter(col("copies") > 1)
    )


def deduplicated_metrics(events: DataFrame) -> DataFrame:
    """Compute deduplicated minute metrics, counting dropped duplicates in `removed_copies`."""
    delivered_counts = events.groupBy(*METRIC_KEY).agg(count("*").alias("delivered"))
    duplicate_count = col("delivered") - col("request_count")
    # Avoid shuffling the user and exact time: they are the last tiebreakers and affect no measure.
    pruned_df = events.withColumns(
        {"user_id": lit(None).cast(STRING), "event_time": col("event_ts")}
    )
    return (
        delivered_counts.join(
            minute_totals(deduplicate(pruned_df)), list(METRIC_KEY), "left"
        )
        .fillna(0, ["request_count", "status_count"])
        .select(*METRIC_KEY, *measures(), duplicate_count.alias("removed_copies"))
    )


def _repartition_by_id(df: DataFrame, num_sorts: int) -> DataFrame:
    """Repartition by id: several partitions per sort if the session config allows, at least one.

    The count is explicit because AQE coalesces by compressed size, overloading tasks with narrow rows.
    """
    spark = df.sparkSession
    target_partitions = max(
        num_sorts * _PARTITIONS_PER_SORT, spark.sparkContext.defaultParallelism
    )
    max_partitions = max(num_sorts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(min(target_partitions, max_partitions), "event_id")
