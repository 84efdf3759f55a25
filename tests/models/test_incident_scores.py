"""Test supervised and unsupervised per-minute service scores against incident tickets."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_add, when

from minutegauge.archive import read_archive_table, read_cleaned_events
from minutegauge.functions.times import timestamp_literal
from minutegauge.models.anomalies import score_anomalies
from minutegauge.models.incident_classifier import predict_incident_probability
from tests.brute_force import area_under_roc, group_by_key
from tests.building import at, event, create_events_df, create_incidents_df
from tests.comparing import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_statement,
)

CUTOFF = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def events(spark, medium_archive) -> DataFrame:
    return read_cleaned_events(spark, medium_archive)


@pytest.fixture(scope="module")
def tickets(spark, medium_archive) -> DataFrame:
    return read_archive_table(spark, medium_archive, "incidents")


@pytest.fixture(scope="module")
def labels(events, tickets) -> dict[tuple, bool]:
    """Map each (minute, service) to whether a ticket overlaps it, for services with tickets."""
    intervals = group_by_key(
        (service.strip(" ").lower(), (start, end))
        for _, service, start, end in collect_rows(tickets)
        if end and end > start
    )
    return {
        (minute, service): any(
            start < minute + timedelta(minutes=1) and end > minute
            for start, end in intervals[service]
        )
        for minute, service in collect_rows(events.select("event_ts", "service"))
        if service in intervals
    }


@pytest.fixture(scope="module")
def scores(events, tickets) -> list[tuple]:
    return collect_rows(predict_incident_probability(events, tickets, CUTOFF))


def test_classifier_detects_held_out_incidents(scores, labels):
    held_out = [(*key, label) for key, label in labels.items() if key[0] >= CUTOFF]
    assert_same_rows([row[:3] for row in scores], held_out)
    assert all(0 <= score <= 1 for *_, score in scores)
    assert area_under_roc(row[2:] for row in scores) >= 0.85


def test_no_leakage_from_future_events_or_held_out_tickets(events, tickets, scores):
    noon = CUTOFF.replace(hour=12)
    before_noon_df = events.filter(col("event_ts") < timestamp_literal(noon))
    shift_days = when(col("started_at") >= timestamp_literal(CUTOFF), 30).otherwise(0)
    shifted_columns = {
        name: timestamp_add("DAY", shift_days, name)
        for name in ("started_at", "ended_at")
    }

    rescored_df = predict_incident_probability(
        before_noon_df, tickets.withColumns(shifted_columns), CUTOFF
    )

    expected = [
        (minute, service, score)
        for minute, service, _, score in scores
        if minute < noon
    ]
    assert_same_rows(rescored_df.drop("in_incident"), expected)


def test_failing_minute_scores_highest_without_training_incidents(spark):
    rows = [event(minutes) for minutes in range(-100, 10)] + [
        event(10, status_code=500)
    ] * 5
    tickets_df = create_incidents_df(spark, [("api", at(10), at(11))])
    scored_df = predict_incident_probability(
        create_events_df(spark, rows), tickets_df, at(0)
    )
    assert area_under_roc(row[2:] for row in collect_rows(scored_df)) == 1


@pytest.mark.parametrize("incident_status, area", [(500, 1.0), (200, 0.5)])
def test_training_handles_perfect_separation_and_uninformative_features(
    spark, incident_status, area
):
    starts = (-50, 10)
    rows = [
        event(
            minutes,
            latency_ms=None,
            status_code=incident_status if minutes in starts else 200,
        )
        for minutes in range(-100, 20)
    ]
    tickets_df = create_incidents_df(
        spark, [("api", at(start), at(start + 1)) for start in starts]
    )

    scored_rows = collect_rows(
        predict_incident_probability(create_events_df(spark, rows), tickets_df, at(0))
    )

    assert all(0 < score < 1 for *_, score in scored_rows)
    assert area_under_roc(row[2:] for row in scored_rows) == area


def test_anomaly_scores_detect_incidents_without_labels(events, labels):
    scored_rows = collect_rows(
        score_anomalies(events).select("event_ts", "service", "anomaly_score")
    )
    assert (
        area_under_roc(
            (labels[row[:2]], row[2]) for row in scored_rows if row[:2] in labels
        )
        >= 0.8
    )


def test_every_minute_gets_a_finite_anomaly_score(spark, awkward_archive):
    scored_rows = collect_records(
        score_anomalies(read_cleaned_events(spark, awkward_archive))
    )
    assert all(math.isfinite(row.pop("anomaly_score")) for row in scored_rows)
    assert_same_rows(
        [tuple(row.values()) for row in scored_rows],
        run_statement("minute_metrics", awkward_archive).drop_columns("status_count"),
    )
