"""Root cause ranking for incidents that affect multiple services.

Failures propagate over time, so the most likely cause is the service that degraded first. Tickets
are filed manually, may be late and may never be closed. Events are used to find the *episode* of
degraded minutes that a ticket refers to, however far it extends before or after the ticket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from minutegauge.functions.text import normalize_key
from minutegauge.functions.times import (
    MICROS_PER_MINUTE,
    WEEK,
    add_minutes,
    to_epoch_minute,
    from_epoch_minute,
)
from minutegauge.models.anomalies import (
    fit_profiles,
    aggregate_minute_signals,
    with_z_scores,
)
from minutegauge.scaling.windows import (
    RunningAggregate,
    sessionize_slots,
    with_running_aggregates,
)
from minutegauge.schemas import METRIC_KEY
from minutegauge.sources.workspace import materialize

# Maximum gap between degraded minutes in one episode, and between a ticket and its episode.
_EPISODE_GAP_MINUTES = 5

# Standard error of a reported start time. Some tickets are far too late or early, so the
# likelihood is flat beyond `_USUAL_ERRORS` standard errors.
_REPORTING_ERROR_MINUTES = 2
_USUAL_ERRORS = 4

# A z-score above this threshold is evidence for a failure, and one below is evidence against.
# It also caps the magnitude of each minute's evidence.
_FAILURE_Z_SCORE = 2.5

# Decay constant: a service's root cause likelihood falls by a factor of e for each such interval
# that its onset lags the earliest one.
_PROPAGATION_MINUTES = 1.0


def group_overlapping_tickets(incidents: DataFrame) -> DataFrame:
    """Merge tickets that overlap in time into incidents, one row per `incident_start` and service.

    A ticket with no end time is treated as lasting one minute.
    """
    tickets = _filter_valid_tickets(incidents).withColumn(
        "ended_at", _end_or_next_minute()
    )

    def accumulate(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        sort_key = unix_micros("started_at")
        return with_running_aggregates(
            materialize(df), [], sort_key, WEEK * MICROS_PER_MINUTE, aggregates
        )

    starts = tickets.groupBy("started_at").agg(F.max("ended_at").alias("ended_at"))
    starts = accumulate(
        starts, open_until=RunningAggregate("max", "ended_at", include_current=False)
    )
    new_start = when(col("started_at") < col("open_until"), None).otherwise(
        col("started_at")
    )
    starts = accumulate(
        starts.withColumn("opening", new_start),
        incident_start=RunningAggregate("max", "opening"),
    )
    return (
        tickets.join(starts.select("started_at", "incident_start"), "started_at")
        .groupBy("incident_start", "service")
        .agg(
            F.min("incident_id").alias("incident_id"),
            F.min("started_at").alias("reported_start"),
        )
    )


def rank_root_causes(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Rank the services in each multi-service incident, with the most likely cause at `place` 1.

    `incident_id` identifies the service's own ticket. Probabilities sum to 1 within an incident.
    """
    tickets = _filter_valid_tickets(incidents)
    scores = materialize(_score_failure_evidence(events, tickets))
    tickets = materialize(_with_episodes(tickets, scores))
    incident_services = group_overlapping_tickets(tickets)
    incident_window = Window.partitionBy("incident_start")
    likelihood = exp(-col("minutes_behind") / _PROPAGATION_MINUTES)
    return (
        _with_onsets(incident_services, tickets, scores)
        .withColumn("service_count", count("*").over(incident_window))
        .filter(col("service_count") > 1)
        .withColumn(
            "minutes_behind",
            F.round(col("onset") - F.min("onset").over(incident_window), 3),
        )
        .select(
            "incident_start",
            row_number()
            .over(incident_window.orderBy("onset", "service"))
            .alias("place"),
            "service",
            "incident_id",
            "service_count",
            "reported_start",
            timestamp_seconds(F.round(col("onset") * 60)).alias("estimated_start"),
            "minutes_behind",
            "peak_departure",
            (likelihood / F.sum(likelihood).over(incident_window)).alias(
                "cause_probability"
            ),
        )
    )


def _filter_valid_tickets(incidents: DataFrame) -> DataFrame:
    tickets = incidents.withColumn("service", normalize_key(col("service")))
    return tickets.filter(
        (col("service") != "") & (_end_or_next_minute() > col("started_at"))
    )


def _end_or_next_minute() -> Column:
    return coalesce("ended_at", add_minutes("started_at", 1))


def _score_failure_evidence(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute each minute's z-score (`departure`) and failure `evidence` (negative if healthy)."""
    minutes = materialize(
        aggregate_minute_signals(events).join(tickets, "service", "left_semi")
    )
    z_score = greatest("errors_now", "slowness_now", lit(0.0))
    threshold = _FAILURE_Z_SCORE
    # A long outage becomes the baseline, so the z-score alone would miss it.
    is_failing = (col("error_count") >= 2) & (
        col("error_count") * 2 >= col("status_count")
    )
    evidence = when(is_failing | (z_score > 2 * threshold), threshold).otherwise(
        z_score - threshold
    )
    return with_z_scores(minutes, fit_profiles(minutes), {"now": (0, 0)}).select(
        *METRIC_KEY, z_score.alias("departure"), evidence.alias("evidence")
    )


def _with_episodes(tickets: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the start of each ticket's first matching episode (`spell_start`) and fill null end times."""
    degraded = scores.filter(col("evidence") > 0)
    episodes = (
        sessionize_slots(
            degraded, "service", "event_ts", "event_ts", _EPISODE_GAP_MINUTES
        )
        .groupBy(col("service").alias("degraded"), "run_start")
        .agg(add_minutes(F.max("event_ts"), 1).alias("run_end"))
    )
    join_conditions = [
        col("service") == col("degraded"),
        col("started_at") <= add_minutes("run_end", _EPISODE_GAP_MINUTES),
        col("run_start") <= add_minutes(_end_or_next_minute(), _EPISODE_GAP_MINUTES),
    ]
    inferred_end = greatest("spell_end", _end_or_next_minute())
    return (
        tickets.join(episodes, join_conditions, "left")
        .groupBy(*tickets.columns)
        .agg(
            F.min("run_start").alias("spell_start"), F.max("run_end").alias("spell_end")
        )
        .withColumn("ended_at", coalesce("ended_at", inferred_end))
    )


def _with_onsets(
    incident_services: DataFrame, tickets: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add each service's `onset` in epoch minutes, as a weighted mean of candidate minutes.

    Candidates surround the start of the service's first ticket and extend back to the start of that
    ticket's episode. A candidate's weight increases with its proximity to the reported start and
    with the total failure evidence from that minute onward. Minutes without events add no evidence.
    """
    first_episodes = tickets.groupBy(
        "service", col("started_at").alias("reported_start")
    ).agg(F.min("spell_start").alias("spell_start"))
    reported_start = to_epoch_minute("reported_start")
    episode_start = to_epoch_minute("spell_start")
    margin = _USUAL_ERRORS * _REPORTING_ERROR_MINUTES
    candidates = sequence(
        least(reported_start, episode_start) - margin, reported_start + margin
    )

    midpoint = col("minute") + 0.5
    service_window = Window.partitionBy("incident_start", "service")
    residual = (
        midpoint - unix_seconds("reported_start") / 60
    ) / _REPORTING_ERROR_MINUTES
    evidence_sum = coalesce(
        F.sum("evidence").over(service_window.orderBy(desc("minute"))), lit(0)
    )
    return (
        incident_services.join(first_episodes, ["service", "reported_start"])
        .withColumn("minute", explode(candidates))
        .withColumn("event_ts", from_epoch_minute(col("minute")))
        .join(scores, list(METRIC_KEY), "left")
        .withColumn(
            "log_weight",
            evidence_sum - least(residual * residual, lit(_USUAL_ERRORS**2)) / 2,
        )
        .withColumn(
            "weight", exp(col("log_weight") - F.max("log_weight").over(service_window))
        )
        .groupBy(*incident_services.columns)
        .agg(
            F.round(F.sum(midpoint * col("weight")) / F.sum("weight"), 3).alias(
                "onset"
            ),
            F.max("departure").alias("peak_departure"),
        )
    )
