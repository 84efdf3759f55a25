"""K-means that, unlike Spark ML's, runs to full convergence and reseeds empty clusters."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    from_json,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)


def k_means(
    df: DataFrame,
    features_col: str,
    k: int,
    start: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Cluster on the array column `features_col`, adding `cluster` and `distance` to its centroid.

    No cluster is empty if there are at least `k` distinct points. `start` sets the initial
    centroids, which are otherwise sampled by hash. `df` is scanned once per iteration, so pass a
    materialized DataFrame.
    """
    points = df.select(col(features_col).alias("point"))
    seeds = points.distinct().orderBy(xxhash64("point")).head(k)
    centroids = list(start or [row.point for row in seeds])[: len(seeds)]
    means = array(
        *(avg(col("point")[i]) for i in range(len(centroids[0]) if centroids else 0))
    )
    agg_exprs = [
        means.alias("mean"),
        F.max(struct("distance", "point")).alias("farthest"),
        F.sum(xxhash64("point").cast("decimal(38, 0)")).alias("members"),
    ]
    seen = set()
    while centroids:
        stats = (
            _with_nearest_centroid(points, "point", centroids)
            .groupBy("cluster")
            .agg(*agg_exprs)
            .collect()
        )
        centroids = [row.mean for row in sorted(stats)]
        membership_hashes = frozenset(row.members for row in stats)
        if membership_hashes in seen:
            break
        seen.add(membership_hashes)
        if len(centroids) < len(seeds):
            centroids.append(max(row.farthest for row in stats).point)
    return _with_nearest_centroid(df, features_col, centroids)


def _with_nearest_centroid(
    df: DataFrame, features_col: str, centroids: list[Sequence[float]]
) -> DataFrame:
    def build_candidate(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(features_col, centroid, lambda x, y: (x - y) * (x - y))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), index.alias("cluster"))

    candidates = transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"), build_candidate
    )
    return df.select("*", inline(array(array_min(candidates))))
