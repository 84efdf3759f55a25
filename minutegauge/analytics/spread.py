"""Failure propagation across services: error rate correlation and cascades via shared users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from minutegauge.functions.measures import error_rate, event_totals
from minutegauge.functions.times import floor_time
from minutegauge.monitoring.alerts import aggregate_outage_traffic
from minutegauge.scaling.components import connected_components
from minutegauge.scaling.windows import sessionize_slots
from minutegauge.schemas import METRIC_KEY
from minutegauge.sources.workspace import materialize

# A correlation this close to zero is rounding noise.
_CORRELATION_EPSILON = 1e-9


def error_correlation(
    events: DataFrame, top_n: int = 10, period_minutes: int = 15, min_periods: int = 5
) -> DataFrame:
    """Correlate each service's error rate with those of the `top_n` busiest services.

    Each (service, period) row joins to at most `top_n` rows, so the cost is linear in the number
    of services.
    """
    period_metrics = materialize(
        events.groupBy(
            floor_time("event_ts", period_minutes).alias("period"), "service"
        )
        .agg(*event_totals())
        .select("period", "service", "request_count", error_rate().alias("rate"))
    )
    top_services = (
        period_metrics.groupBy("service")
        .agg(F.sum("request_count").alias("requests"))
        .orderBy(desc("requests"), "service")
        .limit(top_n)
    )
    rates = period_metrics.filter(col("rate").isNotNull()).select(
        "service", "period", "rate"
    )
    lead_rates = rates.join(top_services, "service", "left_semi").toDF(
        "lead_service", "period", "lead_rate"
    )
    both_have_variance = (F.min("rate") < F.max("rate")) & (
        F.min("lead_rate") < F.max("lead_rate")
    )
    pearson = try_divide(
        covar_pop("rate", "lead_rate"), stddev_pop("rate") * stddev_pop("lead_rate")
    )
    correlation = when(F.abs(pearson) <= _CORRELATION_EPSILON, 0.0).otherwise(pearson)
    return (
        rates.join(lead_rates, "period")
        .filter(col("service") != col("lead_service"))
        .groupBy("lead_service", "service")
        .agg(
            count("*").alias("shared_periods"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(col("shared_periods") >= min_periods)
    )


def error_cascades(events: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Return each failing minute with the start and size of its cascade.

    Failing minutes at most `max_gap_minutes` apart are linked if they share a service or an
    affected user. Same-service links form outages, which are used as the nodes of the graph.
    """
    traffic = materialize(
        aggregate_outage_traffic(events, max_gap_minutes).select(
            *METRIC_KEY, "hit_user", struct("first_minute", "service").alias("node")
        )
    )
    members = materialize(
        traffic.drop("hit_user")
        .distinct()
        .join(
            connected_components(_build_user_edges(traffic, max_gap_minutes)),
            "node",
            "left",
        )
        .select(*METRIC_KEY, coalesce("component", "node").alias("cascade"))
    )
    earliest = F.min(struct(*METRIC_KEY))
    cascades = members.groupBy("cascade").agg(
        earliest["event_ts"].alias("first_minute"),
        earliest["service"].alias("first_service"),
        count("*").alias("cascade_minutes"),
        count_distinct("service").alias("cascade_services"),
    )
    # Materialize both sides of the join so Spark can split a skewed cascade across tasks.
    return members.join(materialize(cascades), "cascade").drop("cascade")


def _build_user_edges(traffic: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Build edges between outages that appear in the same session of a user's errors.

    Each outage is linked to the session's earliest outage. This star topology yields the same
    connected components as linking all pairs, with at most one edge per input row.
    """
    slot_keys = ["hit_user", "slot"]
    user_errors = traffic.filter(col("hit_user").isNotNull()).withColumn(
        "slot", floor_time("event_ts", max_gap_minutes)
    )
    slots = user_errors.groupBy(*slot_keys).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        F.min("node").alias("hub"),
    )
    sessions = sessionize_slots(slots, "hit_user", "first", "last", max_gap_minutes)
    hub = F.min("hub").over(Window.partitionBy("hit_user", "run_start"))
    edges = user_errors.join(sessions.select(*slot_keys, hub.alias("b")), slot_keys)
    return edges.select(col("node").alias("a"), "b")
