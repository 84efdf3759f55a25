"""Point-in-interval range join, implemented as an equi-join on time buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    unix_seconds,
    when,
    zeroifnull,
)

from minutegauge.scaling.ordering import repartition_for_fan_out

_BROADCAST_THRESHOLD_BYTES = 16 * 2**20
_BYTES_PER_COLUMN = 16

# Salt buckets that wide intervals are replicated to. The IDs are above any possible epoch hour.
_WIDE_INTERVAL_BUCKETS = range(2**40, 2**40 + 64)


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    join_key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    wide_from_hours: int = 1000,
    broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES,
    fan_out: bool = False,
) -> DataFrame:
    """Join each point to every interval with the same `join_key` where start <= time <= end.

    A null bound means unbounded, and a point with a null time matches only intervals unbounded at
    both ends. Apart from the join key, `intervals` must have only fixed-width columns.

    Joining on the key alone would compare all of a hot key's points with all of its intervals in
    one task, so the join also uses a bucket: a point is assigned to its hour, and an interval to
    every hour it overlaps. Unbounded or very wide intervals are replicated to a fixed set of extra
    buckets instead, across which the points are salted by hour.

    The size of the intervals is estimated first. They are broadcast if small enough, to avoid
    shuffling the points; otherwise a sort-merge join is used. Set `fan_out` if a point may match
    many intervals: the points are then repartitioned across all tasks before a broadcast join.
    """
    start_hour = _epoch_hour(start_col)
    end_hour = _epoch_hour(end_col)
    wide_buckets = sequence(
        lit(_WIDE_INTERVAL_BUCKETS[0]), lit(_WIDE_INTERVAL_BUCKETS[-1])
    )
    buckets = when(
        end_hour - start_hour < wide_from_hours, sequence(start_hour, end_hour)
    ).otherwise(wide_buckets)
    has_valid_bounds = coalesce(col(start_col) <= col(end_col), lit(True))
    bucketed_intervals = intervals.filter(has_valid_bounds).withColumn(
        "_cell", explode(buckets)
    )

    row_bytes = octet_length(join_key) + _BYTES_PER_COLUMN * len(
        bucketed_intervals.columns
    )
    total_bytes, has_wide = bucketed_intervals.agg(
        zeroifnull(F.sum(row_bytes)), F.max("_cell") >= _WIDE_INTERVAL_BUCKETS[0]
    ).first()
    strategy = "broadcast" if total_bytes <= broadcast_bytes else "merge"

    hour = _epoch_hour(time_col)
    wide_bucket = (
        pmod(zeroifnull(hour), lit(len(_WIDE_INTERVAL_BUCKETS)))
        + _WIDE_INTERVAL_BUCKETS[0]
    )
    after_start = col(start_col).isNull() | (col(time_col) >= col(start_col))
    before_end = col(end_col).isNull() | (col(time_col) <= col(end_col))
    points = points.withColumn(
        "_cell", explode(array(hour, wide_bucket)) if has_wide else hour
    )
    if fan_out and strategy == "broadcast":
        points = repartition_for_fan_out(points, join_key, "_cell")
    candidates = points.join(bucketed_intervals.hint(strategy), [join_key, "_cell"])
    return candidates.filter(after_start & before_end).drop("_cell")


def _epoch_hour(time_col: str) -> Column:
    return floor(unix_seconds(time_col) / 3600)
