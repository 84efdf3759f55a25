"""Skew-resistant time windows that avoid sending all of a key's events to one task.

Callers first aggregate events to one row per key and timestamp. Each key's series is then
partitioned into time blocks, so task size does not grow with the length of the history either.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from minutegauge.functions.numbers import floor_to_multiple
from minutegauge.functions.times import WEEK, add_minutes, to_epoch_minute


class RollingSum(NamedTuple):
    """The sum of `column` from `first` to `last` minutes after a row; negative means before."""

    column: str
    first: int
    last: int

    def over(self, window: WindowSpec) -> Column:
        """Return the rolling sum over a window ordered by epoch minute, or 0 if it has no values.

        Spark recomputes a sliding frame for each row. The difference of two cumulative sums gives
        the same result at a cost independent of the frame size.
        """

        def cumulative_sum(offset: int) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, offset)
            return coalesce(F.sum(self.column).over(frame), lit(0))

        return cumulative_sum(self.last) - cumulative_sum(self.first - 1)


class RunningAggregate(NamedTuple):
    """The sum, minimum or maximum of `column` over a key's rows up to the current one."""

    kind: Literal["sum", "min", "max"]
    column: str
    include_current: bool = True

    def over(self, window: WindowSpec, column: str, include_current: bool) -> Column:
        """Return the running aggregate of `column` from the start of an ordered window."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        return self.of(column).over(frame)

    def of(self, column: str) -> Column:
        """Apply the aggregate function to `column`."""
        return call_function(self.kind, column)

    def combine(self, earlier: Column, later: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.kind == "sum":
            return coalesce(earlier, lit(0)) + coalesce(later, lit(0))
        return least(earlier, later) if self.kind == "min" else greatest(earlier, later)


def with_rolling_sums(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, RollingSum],
) -> DataFrame:
    """Add time-based rolling sums to a series with one row per key and minute.

    The window is partitioned by key and week. Rows near a week boundary are replicated to any
    neighbouring week whose frames include them.
    """
    lookback = max(0, *(-spec.first for spec in sums.values()))
    lookahead = max(0, *(spec.last for spec in sums.values()))
    minute = col("_minute")
    weeks = sequence(
        floor_to_multiple(minute - lookahead, WEEK),
        floor_to_multiple(minute + lookback, WEEK),
        lit(WEEK),
    )
    week_window = Window.partitionBy(*keys, "_week").orderBy(minute)
    return (
        series.withColumn("_minute", to_epoch_minute(time_col))
        .withColumn("_week", explode(weeks))
        .withColumns({name: spec.over(week_window) for name, spec in sums.items()})
        .filter(col("_week") == floor_to_multiple(minute, WEEK))
        .drop("_minute", "_week")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to rows that are unique by non-null keys and an integer `position`.

    Each block of positions is scanned independently. A second, much smaller window over one summary
    row per block aggregates the preceding blocks. `df` is read twice, so materialize it first.
    """
    df = df.withColumn("_block", floor_to_multiple(position, block_size))
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    prefix_aggs = {f"_before_{name}": agg for name, agg in aggregates.items()}
    block_prefixes = (
        df.groupBy(*keys, "_block")
        .agg(*[agg.of(agg.column).alias(name) for name, agg in prefix_aggs.items()])
        .withColumns(
            {
                name: agg.over(cross_block_window, name, False)
                for name, agg in prefix_aggs.items()
            }
        )
    )
    return (
        df.withColumns(
            {
                name: agg.over(block_window, agg.column, agg.include_current)
                for name, agg in aggregates.items()
            }
        )
        .join(block_prefixes, [*keys, "_block"])
        .withColumns(
            {
                name: agg.combine(col(f"_before_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_block", *prefix_aggs)
    )


def sessionize_slots(
    slots: DataFrame, key_col: str, start_col: str, end_col: str, max_gap_minutes: int
) -> DataFrame:
    """Group each key's time slots into sessions and add the session start as `run_start`.

    A slot is active from `start_col` to `end_col`, and a gap of more than `max_gap_minutes`
    starts a new session. Slots are minute-aligned, so the time range bounds the rows per key.
    """
    window = Window.partitionBy(key_col).orderBy(start_col)
    is_same_session = col(start_col) <= add_minutes(
        lag(end_col).over(window), max_gap_minutes
    )
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots_with_starts = slots.withColumn(
        "run_start", when(is_same_session, None).otherwise(col(start_col))
    )
    return slots_with_starts.withColumn(
        "run_start", F.max("run_start").over(cumulative_frame)
    )
