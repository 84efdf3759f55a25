"""Global row numbering, and repartitioning ahead of a fan-out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from minutegauge.sources.workspace import materialize


def with_global_position(sorted_df: DataFrame) -> DataFrame:
    """Prepend a 1-based `position` column to a DataFrame that has just been sorted.

    Each range partition numbers its own rows; the global window only covers the partition sizes.
    """
    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = materialize(sorted_df.withColumns(id_cols))
    offsets = (
        indexed.groupBy("_range")
        .agg(count("*").alias("size"), F.max("_id").alias("last_id"))
        .withColumn(
            "_shift", F.sum("size").over(Window.orderBy("_range")) - col("last_id")
        )
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    joined = indexed.join(broadcast(offsets.select("_range", "_shift")), "_range")
    position = (col("_id") + col("_shift")).alias("position")
    return joined.select(position, *sorted_df.columns).orderBy("position")


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, regardless of input size.

    Spark sizes tasks by their input, so a small input would otherwise fan out in a single task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
