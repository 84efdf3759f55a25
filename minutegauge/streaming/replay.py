"""Replay an archived table through a streaming job in arrival order.

Rows are written as files in several batches. After each batch the job is started and runs until
caught up, as it would under a scheduler, so it resumes from its checkpoint every time.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from minutegauge.archive import write_files
from minutegauge.session import overridden, scale_input_splits
from minutegauge.sources.jsonl import watch_events
from minutegauge.sources.tables import append_table
from minutegauge.sources.workspace import scratch_folder
from minutegauge.streaming.job import StreamJob, watch_raw_events

NUM_REPLAY_BATCHES = 3

# A task may hold three sorted copies of its partition of a batch, at about 250 bytes per row.
_ROWS_PER_PARTITION = 250_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def replay_raw_events(
    raw_df: DataFrame, job: StreamJob, num_batches: int = NUM_REPLAY_BATCHES
) -> None:
    """Stream raw events through `job` in order of `extracted_ts`."""
    _replay(
        split_by_arrival_time(raw_df, "extracted_ts", num_batches),
        append_table,
        watch_raw_events,
        job,
    )


def replay_lines(
    lines_df: DataFrame, job: StreamJob, num_batches: int = NUM_REPLAY_BATCHES
) -> None:
    """Rebuild the lines' source files and stream them through `job` in order of `landed_at`."""
    read_stream = partial(watch_events, recursiveFileLookup=True)
    _replay(
        split_by_arrival_time(lines_df, "landed_at", num_batches),
        write_files,
        read_stream,
        job,
    )


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into equal-width arrival time ranges. Rows with the same time share a batch."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(arrival_column)), unix_micros(F.max(arrival_column))
    ).first()
    if min_micros is None:
        return []
    interval_micros = (max_micros - min_micros) // num_batches + 1

    def select_batch(start: int) -> DataFrame:
        start_ts, end_ts = (
            timestamp_micros(lit(bound)) for bound in (start, start + interval_micros)
        )
        return df.filter(
            (col(arrival_column) >= start_ts) & (col(arrival_column) < end_ts)
        )

    return [
        select_batch(start)
        for start in range(min_micros, max_micros + 1, interval_micros)
    ]


def _replay(
    batches: Sequence[DataFrame],
    write_batch: Callable[[DataFrame, str], object],
    read_stream: Callable[[SparkSession, str], DataFrame],
    job: StreamJob,
) -> None:
    spark = job.spark
    with scratch_folder(spark) as input_dir, _configure_state_partitions(
        spark, batches
    ):
        for batch_df in batches:
            with scale_input_splits(spark, len(batches)):
                write_batch(batch_df, input_dir)
            job.start(read_stream(spark, input_dir)).awaitTermination()


def _configure_state_partitions(
    spark: SparkSession, batches: Sequence[DataFrame]
) -> AbstractContextManager:
    """Set the number of state partitions, which Spark cannot coalesce or split later.

    Use the session's setting, or one per core if unset, unless a batch needs more.
    """
    min_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    required_partitions = [
        ceil(batch_df.count() / _ROWS_PER_PARTITION) for batch_df in batches
    ]
    return overridden(
        spark,
        {_SHUFFLE_PARTITIONS_KEY: str(max([min_partitions, *required_partitions]))},
    )
