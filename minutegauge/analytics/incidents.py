"""Join incident tickets to events to measure their impact and time to detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from minutegauge.functions.measures import event_totals, is_error, measures
from minutegauge.functions.text import normalize_key
from minutegauge.functions.times import (
    MICROS_PER_SECOND,
    add_minutes,
    floor_time,
    micros_between,
)
from minutegauge.monitoring.alerts import is_failing
from minutegauge.operators.metrics import minute_totals
from minutegauge.scaling.intervals import join_intervals


def filter_valid_tickets(incidents: DataFrame) -> DataFrame:
    """Normalize service names and keep tickets that have a service and a positive duration."""
    tickets = incidents.withColumn("service", normalize_key(col("service")))
    return tickets.filter(
        col("service").isNotNull() & (col("ended_at") > col("started_at"))
    )


def incident_impact(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the metrics of each ticket's service over the interval [started_at, ended_at)."""
    tickets = filter_valid_tickets(incidents)
    affected_users = count_distinct(when(is_error(), col("user_id")))
    incident_totals = (
        join_intervals(
            events, tickets, "service", "event_time", "started_at", "ended_at"
        )
        .filter(col("event_time") < col("ended_at"))
        .groupBy("incident_id")
        .agg(*event_totals(), affected_users.alias("affected_users"))
    )
    service = normalize_key(col("service")).alias("service")
    return (
        incidents.join(incident_totals, "incident_id", "left")
        .fillna(0, ["request_count", "status_count", "affected_users"])
        .select("incident_id", service, *measures(), "affected_users")
    )


def join_minutes_to_tickets(minutes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each minute (`event_ts`) of a service to every valid ticket that overlaps it."""
    tickets = tickets.withColumn("first_minute", floor_time("started_at"))
    joined = join_intervals(
        minutes, tickets, "service", "event_ts", "first_minute", "ended_at"
    )
    return joined.filter(col("event_ts") < col("ended_at")).drop("first_minute")


def detection_delays(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Compute whether and how quickly the outage rule would have detected each valid ticket.

    A failing minute is only known once it has ended, so `detected_at` is the end of the first one
    that overlaps the ticket. It is null if there is none, as with latency-only incidents.
    """
    tickets = filter_valid_tickets(incidents)
    detections = (
        join_minutes_to_tickets(minute_totals(events).filter(is_failing()), tickets)
        .groupBy("incident_id")
        .agg(
            count("*").alias("failing_minutes"),
            add_minutes(F.min("event_ts"), 1).alias("detected_at"),
        )
    )
    delay = micros_between("started_at", "detected_at") / MICROS_PER_SECOND
    return tickets.join(detections, "incident_id", "left").select(
        "incident_id",
        "service",
        "started_at",
        zeroifnull("failing_minutes").alias("failing_minutes"),
        "detected_at",
        delay.alias("delay_seconds"),
    )
