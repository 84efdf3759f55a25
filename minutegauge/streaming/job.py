"""Shared source, checkpointing and startup logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from minutegauge.schemas import TIMESTAMP, RAW_EVENTS
from minutegauge.session import configure, override_if_unset
from minutegauge.sources.batch_tables import BatchTable, KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a query temporarily overrides session config, so only one thread may do it at a time.
_QUERY_START_LOCK = Lock()


def watch_raw_events(
    spark: SparkSession, folder: str, **source_options: str | int
) -> DataFrame:
    """Stream raw events from the Parquet files in `folder` and its subdirectories.

    Files must be written atomically and never modified; rewritten rows are counted again.
    """
    reader = configure(spark).readStream.schema(RAW_EVENTS).options(**source_options)
    return reader.parquet(folder, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `root`.

    On restart, Spark replays the uncommitted micro-batch with the same ID and rows. All writes
    are keyed by batch ID, so retries are idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, at interval `every` (e.g. '1 minute') or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _QUERY_START_LOCK, override_if_unset(
            self.spark, _get_state_store_defaults(keeps_running=bool(every))
        ):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.root}/progress")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def _batch_table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}", schema)

    def _keyed_table(
        self, name: str, schema: StructType, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Return a keyed table, partitioned by date if its key includes a timestamp."""
        timestamp_column = next(
            (column for column in key_columns if schema[column].dataType == TIMESTAMP),
            None,
        )
        return KeyedTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            key_columns,
            dated_by=timestamp_column,
        )


def _get_state_store_defaults(keeps_running: bool) -> dict[str, str]:
    return {
        # There is no watermark, so state is never evicted and must be kept off-heap.
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        # Tracking the state row count would require a read before every write.
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # Changelog checkpointing speeds up batches, but a short run ends before the changelog is
        # compacted, so every restart would replay all of it.
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ).lower(),
    }
