import pytest

from minutegauge.models.queries import incident_root_cause_ranking
from minutegauge.models.root_causes import rank_root_causes, group_overlapping_tickets
from tests.brute_force import group_by_key
from tests.building import at, event, create_events_df, create_incidents_df
from tests.comparing import assert_same_rows, collect_records


def make_service_events(service: str, failure_start: int) -> list[dict]:
    return [
        event(
            minutes,
            service=service,
            status_code=500 if failure_start <= minutes < 20 else 200,
        )
        for minutes in range(-300, 40)
    ] * 4


def test_overlapping_tickets_merge_into_one_incident(spark):
    tickets = [
        ("Long ", at(0), at(30)),
        ("long", at(1), at(2)),
        ("open", at(29), None),
        ("after", at(60), at(61)),
        ("reversed", at(5), at(4)),
        (None, at(0), at(90)),
    ]
    actual_df = group_overlapping_tickets(create_incidents_df(spark, tickets)).select(
        "service", "incident_start"
    )
    assert_same_rows(actual_df, [("long", at(0)), ("open", at(0)), ("after", at(60))])


def test_earliest_failing_service_ranks_first_even_if_reported_last(spark):
    rows = (
        make_service_events("cause", 0)
        + make_service_events("next", 2)
        + make_service_events("last", 4)
        + make_service_events("alone", 99)
    )
    tickets = [
        ("cause", at(3), at(20)),
        ("next", at(2.5), at(20)),
        ("last", at(2), at(20)),
        ("alone", at(30), at(35)),
    ]

    ranking_df = rank_root_causes(
        create_incidents_df(spark, tickets), create_events_df(spark, rows)
    )

    ranked = collect_records(ranking_df.orderBy("place"))
    assert [row["service"] for row in ranked] == ["cause", "next", "last"]
    assert ranked[0]["cause_probability"] > 0.5
    assert at(0) <= ranked[0]["estimated_start"] < at(1)


def test_ranks_are_consecutive_and_probabilities_sum_to_one_per_incident(
    spark, medium_archive
):
    ranked = collect_records(
        incident_root_cause_ranking(spark, medium_archive).orderBy("place")
    )
    incidents = group_by_key((row["incident_start"], row) for row in ranked)
    assert incidents
    for candidates in incidents.values():
        probabilities = [row["cause_probability"] for row in candidates]
        assert [row["place"] for row in candidates] == list(
            range(1, candidates[0]["service_count"] + 1)
        )
        assert probabilities == sorted(probabilities, reverse=True) and sum(
            probabilities
        ) == pytest.approx(1)


def test_root_cause_ranks_first_despite_long_reporting_delay(spark):
    rows = (
        make_service_events("cause", -40)
        + make_service_events("backlog", -25)
        + make_service_events("straggler", 10)
    )
    tickets = [
        ("backlog", at(-24), None),
        ("cause", at(0), at(5)),
        ("straggler", at(10), at(20)),
    ]

    ranking_df = rank_root_causes(
        create_incidents_df(spark, tickets), create_events_df(spark, rows)
    )

    ranked = collect_records(ranking_df.orderBy("place"))
    assert [row["service"] for row in ranked] == ["cause", "backlog", "straggler"]
    assert at(-40) <= ranked[0]["estimated_start"] < at(-39)
