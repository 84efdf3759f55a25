"""Per-service latency baselines, computed by iterative sigma clipping of high outliers.

Clipping only removes the upper tail of a histogram. Each pass therefore aggregates the remaining
values across the cluster, then folds over just the highest ones in descending order, within a
single row in the JVM. Services that have not converged by then need another pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_multiply,
    when,
)

from minutegauge.scaling.quantiles import build_histogram
from minutegauge.sources.workspace import materialize, materialized

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_MOMENTS = ("count", "total", "squares")


def sigma_clipped_baseline(
    events: DataFrame, num_sigmas: int = 3, top_values: int = 1000
) -> DataFrame:
    """Compute each service's baseline latency and alert threshold after clipping high outliers.

    Latencies more than `num_sigmas` standard deviations above the mean are removed iteratively
    until none remain. The events are read once. `top_values` is the number of values scanned per
    pass and does not affect the result. Up to 1,000, Spark by default applies this limit within
    each task before the shuffle.
    """
    histogram = build_histogram(
        events.filter(isnotnull("latency_ms")), ["service"], "latency_ms"
    )
    with materialized(histogram) as full_histogram:
        states = [
            materialize(
                _run_clipping_pass(full_histogram, None, num_sigmas, top_values)
            )
        ]
        while not (unconverged := states[-1].filter(~col("walk.done"))).isEmpty():
            states.append(
                materialize(
                    _run_clipping_pass(
                        full_histogram, unconverged, num_sigmas, top_values
                    )
                )
            )

    moments = col("walk.kept")
    count = moments["count"].cast("double")
    exact, approx = _spread(moments)
    mean = moments["total"].cast("double") / count
    stddev = sqrt(coalesce(exact.cast("double"), greatest(approx, lit(0.0)))) / count
    return (
        reduce(DataFrame.union, states)
        .filter("walk.done")
        .select(
            "service",
            col("walk.latency_count"),
            moments["count"].cast("long").alias("kept_count"),
            col("walk.rounds"),
            mean.alias("mean_ms"),
            stddev.alias("deviation_ms"),
            (mean + stddev * num_sigmas).alias("limit_ms"),
        )
    )


def _run_clipping_pass(
    histogram: DataFrame, prev_states: DataFrame | None, num_sigmas: int, top_n: int
) -> DataFrame:
    """Run one clipping pass and return each service's updated state in the `walk` column.

    `walk.kept` holds the moments of the retained values, and `walk.limit` holds the moments that
    define the current clipping threshold.
    """
    latency = col("latency_ms")
    state = col("walk")
    if prev_states is not None:
        is_retained = (latency < state["lowest"]) & ~_exceeds_limit(
            latency, state["limit"], num_sigmas
        )
        histogram = histogram.join(prev_states, "service").filter(is_retained)
    moments = struct(
        *(
            F.sum(term).alias(name)
            for name, term in _moment_terms(latency, col("weight"))
        )
    )
    rank_window = Window.partitionBy("service").orderBy(latency.desc())
    services = (
        histogram.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .groupBy("service")
        .agg(
            sort_array(collect_list(struct(latency, "weight")), asc=False).alias(
                "highest"
            )
        )
        .join(histogram.groupBy("service").agg(moments.alias("kept")), "service")
    )
    if prev_states is None:
        initial_state = struct(
            col("kept.count").cast("long").alias("latency_count"),
            "kept",
            when(lit(False), col("kept")).alias("limit"),
            lit(None).cast("int").alias("lowest"),
            lit(0).alias("rounds"),
            lit(False).alias("done"),
        )
    else:
        services = services.join(prev_states, "service")
        initial_state = state.withField("kept", col("kept"))
    final_state = aggregate(
        "highest",
        initial_state,
        lambda acc, entry: _update_clipping_state(acc, entry, num_sigmas),
    )
    return services.select("service", final_state.alias("walk"))


def _update_clipping_state(state: Column, entry: Column, num_sigmas: int) -> Column:
    latency = entry["latency_ms"]
    moments = state["kept"]
    remaining_moments = [
        (moments[name] - term).alias(name)
        for name, term in _moment_terms(latency, entry["weight"])
    ]
    clipped_state = state.withField("kept", struct(*remaining_moments)).withField(
        "lowest", latency
    )
    next_round_state = clipped_state.withField("limit", moments).withField(
        "rounds", state["rounds"] + 1
    )
    return (
        when(state["done"], state)
        .when(_exceeds_limit(latency, state["limit"], num_sigmas), clipped_state)
        .when(_exceeds_limit(latency, moments, num_sigmas), next_round_state)
        .otherwise(state.withField("done", lit(True)))
    )


def _moment_terms(latency: Column, weight: Column) -> list[tuple[str, Column]]:
    weight = weight.cast(_EXACT_DECIMAL_TYPE)
    return list(zip(_MOMENTS, (weight, weight * latency, weight * latency * latency)))


def _exceeds_limit(latency: Column, moments: Column, num_sigmas: int) -> Column:
    """Check whether a latency is above the clipping threshold.

    Uses exact integer arithmetic when the values fit in 38 digits, because a latency equal to the
    threshold must be retained.
    """
    excess = moments["count"] * latency - moments["total"]
    exact, approx = _spread(moments)
    exact_comparison = try_multiply(excess, excess) > try_multiply(
        exact, lit(num_sigmas**2)
    )
    return (excess > 0) & coalesce(
        exact_comparison, F.pow(excess, 2) > approx * num_sigmas**2
    )


def _spread(moments: Column) -> tuple[Column, Column]:
    """Return variance times count squared, as a decimal (null on overflow) and as a double."""
    count, total, sum_squares = (moments[name] for name in _MOMENTS)
    exact = try_multiply(count, sum_squares) - try_multiply(total, total)
    return exact, count.cast("double") * sum_squares.cast("double") - F.pow(total, 2)
