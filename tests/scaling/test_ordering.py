from pyspark.sql.functions import col

from minutegauge.scaling.ordering import with_global_position
from minutegauge.session import overridden
from tests.comparing import collect_rows


def test_global_positions_are_consecutive_across_range_partitions(spark):
    df = spark.range(500).select((col("id") * 37 % 100).alias("value"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(with_global_position(df.orderBy("value")))
    assert actual == [(i + 1, i // 5) for i in range(500)]
