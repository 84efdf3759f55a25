"""Spark session configuration that the jobs depend on. The caller owns the session itself."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

T = TypeVar("T")

_TIME_ZONE_KEY = "spark.sql.session.timeZone"
_UTC_ALIASES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"}

_REQUIRED_CONF = {
    _TIME_ZONE_KEY: "UTC",
    # Parquet keeps statistics for this timestamp type, which enables data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise `from_json` can return a partially parsed malformed line as a valid record.
    "spark.sql.json.enablePartialResults": "false",
}

_DEFAULT_CONF = {
    # Without this, Spark leaves a skewed join key in one task if splitting it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which makes whole-stage codegen much slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parsing a megabyte of compressed events is expensive enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1MB",
    # By default Spark lists each path in its own task, and the task overhead dwarfs the result.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# During a sort, events take about 15 times their compressed size on disk.
SORTABLE_BYTES = 16 * 2**20
_SPLIT_SIZE_CONF = {"spark.sql.files.maxPartitionBytes": str(SORTABLE_BYTES)}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus defaults for any unset keys. Called by every reader."""
    for key, value in {
        **_REQUIRED_CONF,
        **_get_unset_defaults(spark, _DEFAULT_CONF),
    }.items():
        spark.conf.set(key, value)
    return spark


def limit_input_split_size(spark: SparkSession) -> None:
    """Cap the input split size so each task can sort in memory, unless it is already configured.

    Spark computes splits only when an action runs, so the setting stays in effect for the session.
    """
    for key, value in _get_unset_defaults(spark, _SPLIT_SIZE_CONF).items():
        spark.conf.set(key, value)


def require_utc(spark: SparkSession) -> None:
    """Raise for a non-UTC session, where naive timestamps and dates silently use local time."""
    time_zone = spark.conf.get(_TIME_ZONE_KEY)
    if time_zone not in _UTC_ALIASES:
        raise ValueError(
            f"the session time zone is {time_zone}; call minutegauge.configure(spark)"
        )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_if_unset(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Like `overridden`, but only for keys that are not already set on the session."""
    return overridden(spark, _get_unset_defaults(spark, defaults))


def scale_input_splits(spark: SparkSession, num_slices: int) -> AbstractContextManager:
    """Temporarily default to enough input splits for each time slice to use every core."""
    min_partitions = max(num_slices, 1) * spark.sparkContext.defaultParallelism
    return override_if_unset(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by `build` for the lifetime of the SparkContext.

    Building each expression node requires a JVM call, which adds up across small micro-batches.
    """
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
