"""Spark session helpers for corpus operators: configuration, code shipping and checkpointing."""

from pyspark.sql import DataFrame, SparkSession

from minutegauge.session import configure, override_if_unset
from minutegauge.shipping import ship_library
from minutegauge.sources.workspace import materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Shuffle files are never reread once a checkpoint is written, so clean them up immediately.
CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    with override_if_unset(configure(df.sparkSession), CHECKPOINT_CONF):
        return materialize(df)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size for long texts."""
    configure(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8MB")
    ship_library()
