"""DataFrame helpers shared by the corpus operators. All run in the JVM."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from minutegauge.llm.runtime import checkpoint_to_storage

_MIN_BLOCKS = 1024
_ROWS_PER_BLOCK = 100_000


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in a single call, regardless of how many values it contains."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed a small table in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return call_function("div", dividend, lit(divisor))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total UTF-8 size of `text`, which operators use to choose a partition count."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by `key` so the result can be joined back to data that may be skewed on it.

    Spark splits a skewed join key only if both sides come directly from a shuffle. The redundant
    second grouping column prevents the join from reusing the aggregate's partitioning.
    """
    return df.groupBy(key, F.hash(key).alias("_spread")).agg(*agg_exprs).drop("_spread")


def with_running_offset(
    df: DataFrame,
    weight: Column,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Add `running_offset`, the cumulative `weight` of the preceding rows in each group.

    Row order follows a hash of `id_cols`, regardless of partitioning. Groups are split into blocks
    of bounded size, so no task holds a whole group. `n_rows` can be approximate. Reads `df` twice.
    """
    n_blocks = max(_MIN_BLOCKS, n_rows // _ROWS_PER_BLOCK)
    blocked = df.withColumns(
        {"_block": pmod(xxhash64(*id_cols), n_blocks), "_weight": weight}
    )
    preceding = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*preceding)
    )
    row_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*id_cols)
        .rowsBetween(*preceding)
    )
    block_offsets = (
        blocked.groupBy(*group_cols, "_block")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group_cols, "_block", F.sum("_weight").over(block_window).alias("_base")
        )
    )
    offset_in_block = coalesce(F.sum("_weight").over(row_window), lit(0))
    offset = coalesce("_base", lit(0)) + offset_in_block
    return blocked.join(block_offsets, [*group_cols, "_block"]).select(
        *df.columns, offset.alias("running_offset")
    )


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Set `component` by looking up `node_col`. An isolated node is its own component."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labelled = df.join(labels, node_col, "left")
    return labelled.withColumn("component", coalesce("_label", node_col)).drop("_label")


def with_component_min(df: DataFrame, column: str) -> DataFrame:
    """Add `first`: the minimum `column` per `component`, or the row's value if it has none."""
    df = checkpoint_to_storage(df)
    stats = aggregate_for_skew_join(
        df, "component", F.min(column).alias("first"), count("*").alias("_rows")
    )
    minimums = stats.filter(col("_rows") > 1).drop("_rows")
    return df.join(minimums, "component", "left").withColumn(
        "first", coalesce("first", column)
    )
