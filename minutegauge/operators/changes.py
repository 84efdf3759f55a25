"""Change detection for upserts, and the resulting incremental updates to metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from minutegauge.functions.measures import event_totals
from minutegauge.functions.text import first_matching_label
from minutegauge.schemas import METRIC_KEY, TOTALS


def join_stored_rows(
    df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add the matching stored row's non-key columns as the struct `old`, or null if unmatched.

    The stored rows are never broadcast. Spark would estimate their size from the compressed
    files, which greatly understates their size in memory.
    """
    value_columns = [name for name in stored_df.columns if name not in join_keys]
    old_df = stored_df.select(*join_keys, struct(*value_columns).alias("old"))
    return df.join(old_df.hint("merge"), list(join_keys), "left")


def detect_event_changes(corrections: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return corrections that insert or update an event, with `change_type` and the `old` event.

    Both inputs must have one row per id. An outer join could only broadcast the large side, so a
    semi-join filters it first. A small enough backfill then avoids shuffling all stored events.
    """
    matched_df = stored_df.join(corrections.select("event_id"), "event_id", "left_semi")
    new_values = struct(*[name for name in stored_df.columns if name != "event_id"])
    change_type = first_matching_label(
        {"inserted": col("old").isNull(), "updated": new_values != col("old")}
    )
    return (
        join_stored_rows(corrections, matched_df, ["event_id"])
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
    )


def compute_totals_delta(changes: DataFrame) -> DataFrame:
    """Compute the delta to minute totals from `detect_event_changes`: new minus replaced events."""
    fields = [*METRIC_KEY, "latency_ms", "status_code"]
    added_df = changes.select(*fields, lit(1).alias("sign"))
    removed_df = changes.filter(col("old").isNotNull()).select(
        *[f"old.{name}" for name in fields], lit(-1).alias("sign")
    )
    return (
        added_df.unionByName(removed_df)
        .groupBy(*METRIC_KEY, "sign")
        .agg(*event_totals())
        .groupBy(*METRIC_KEY)
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in TOTALS.names])
    )


def add_to_stored_totals(totals: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add minute `totals` to the matching stored totals, keeping the previous values as `old`."""
    return join_stored_rows(totals, stored_df, METRIC_KEY).withColumns(
        {name: zeroifnull(name) + zeroifnull(f"old.{name}") for name in TOTALS.names}
    )


def metric_change_type() -> Column:
    """Return the change type of an `add_to_stored_totals` row, or null if no measure changed."""
    count_columns = ("request_count", "status_count", "error_count")
    same_counts = struct(*count_columns) == struct(
        *[f"old.{name}" for name in count_columns]
    )
    return first_matching_label(
        {
            "inserted": col("old").isNull(),
            "deleted": col("request_count") == 0,
            "updated": ~(same_counts & _same_mean_latency()),
        }
    )


def _same_mean_latency() -> Column:
    """Compare the old and new mean latencies exactly, using cross-multiplication."""
    new_sum, new_count, old_sum, old_count = (
        zeroifnull(f"{prefix}{name}").cast("decimal(25, 0)")
        for prefix in ("", "old.")
        for name in ("latency_sum", "latency_count")
    )
    return ((new_count == 0) == (old_count == 0)) & (
        new_sum * old_count == old_sum * new_count
    )
