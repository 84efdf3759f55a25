"""Exact nearest-rank percentiles of integers, without collecting a group's values.

The p-th percentile of n values is the value at rank ceil(p * n / 100) in ascending order.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from minutegauge.sources.workspace import materialize


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its row count as `weight`.

    Equal values are combined before the shuffle, so a group's size depends on its distinct values
    rather than its row count. Nulls have zero weight but keep their group in the result.
    """
    return df.groupBy(*keys, value_col).agg(count(value_col).alias("weight"))


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's `total` weight and each row's inclusive cumulative weight as `rank`."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return histogram.withColumns(
        {
            "rank": weight_sum.over(cumulative_frame),
            "total": weight_sum.over(full_frame),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression that selects a percentile of `value_col` from ranked rows."""
    return F.min(when(_reaches_percentile(col("rank"), percent), col(value_col)))


def compute_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return the `total` weight and the named percentiles for each group of a histogram."""
    return _aggregate_percentiles(
        with_cumulative_weights(histogram, keys, value_col), keys, value_col, percents
    )


def compute_binned_percentiles(
    df: DataFrame,
    bin_histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Like `compute_percentiles`, for high-cardinality values that a histogram would not reduce.

    Each row's `band` column holds its value's coarse bin, and `bin_histogram` counts rows per bin.
    It identifies the bins containing the target ranks; only their rows are ranked, bin by bin. If
    those bins are few enough to broadcast, the other rows are never shuffled.
    """
    preceding_weight = col("rank") - col("weight")
    is_target_bin = reduce(
        or_,
        (
            _reaches_percentile(col("rank"), p)
            & ~_reaches_percentile(preceding_weight, p)
            for p in percents.values()
        ),
    )
    target_bins = materialize(
        with_cumulative_weights(bin_histogram, keys, "band")
        .filter(is_target_bin)
        .select(*keys, "band", preceding_weight.alias("below"), "total")
    )
    candidates = df.join(target_bins, [*keys, "band"])
    bin_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked = build_histogram(candidates, target_bins.columns, value_col).withColumn(
        "rank", col("below") + F.sum("weight").over(bin_window)
    )
    return _aggregate_percentiles(ranked, keys, value_col, percents)


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("total") * percent


def _aggregate_percentiles(
    ranked: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    percentile_cols = [
        percentile(value_col, percent).alias(name) for name, percent in percents.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("total").alias("total"), *percentile_cols)
