import math
from random import Random
from statistics import mean, median_low, pvariance

from minutegauge.analytics.change_points import latency_change_points
from minutegauge.analytics.clipping import sigma_clipped_baseline
from minutegauge.analytics.latency import smoothed_latency
from minutegauge.archive import read_cleaned_events
from minutegauge.functions.times import HOUR
from tests import brute_force
from tests.brute_force import group_by_key
from tests.building import at, event, create_events_df
from tests.comparing import assert_same_rows, collect_records, collect_rows


def get_records_with_latency(events_df) -> list[dict]:
    return [row for row in collect_records(events_df) if row["latency_ms"] is not None]


def test_sigma_clipping_matches_iterative_reference(spark, awkward_archive):
    at_threshold = [event(service="edge", latency_ms=ms) for ms in [0] * 9 + [10]]
    long_tail = [
        event(service="tail", latency_ms=3 ** max(n, 0)) for n in range(-20, 20)
    ]
    extra_df = create_events_df(
        spark, [*at_threshold, *long_tail, event(service="single")]
    )
    events_df = read_cleaned_events(spark, awkward_archive).unionByName(extra_df)

    expected = []
    for service, values in group_by_key(
        (e["service"], e["latency_ms"]) for e in get_records_with_latency(events_df)
    ).items():
        inliers, iterations = brute_force.sigma_clip(values)
        mean_latency = float(mean(inliers))
        stddev = math.sqrt(pvariance(inliers))
        threshold = mean_latency + 3 * stddev
        expected.append(
            (
                service,
                len(values),
                len(inliers),
                iterations,
                mean_latency,
                stddev,
                threshold,
            )
        )

    assert ("edge", 10, 10, 0, 1.0, 3.0, 10.0) in expected
    assert_same_rows(sigma_clipped_baseline(events_df), expected)
    multi_pass_df = sigma_clipped_baseline(extra_df, top_values=7)
    assert_same_rows(
        multi_pass_df, [row for row in expected if row[0] in ("edge", "tail", "single")]
    )


def test_smoothed_latency_matches_sequential_ewma_over_long_history(
    spark, awkward_archive
):
    rng = Random(4)
    history = [
        event(m, service="old", latency_ms=rng.randrange(999)) for m in range(21_000)
    ]
    events_df = read_cleaned_events(spark, awkward_archive).unionByName(
        create_events_df(spark, history)
    )
    latencies_by_minute = group_by_key(
        ((e["service"], e["event_ts"]), e["latency_ms"])
        for e in get_records_with_latency(events_df)
    )

    expected, ewma_by_service = [], {}
    for (service, minute), values in sorted(latencies_by_minute.items()):
        latency = sum(values) / len(values)
        previous_ewma = ewma_by_service.get(service)
        if previous_ewma is None:
            ewma_by_service[service] = latency
        else:
            ewma_by_service[service] = 0.8 * previous_ewma + 0.2 * min(
                latency, 3 * (previous_ewma + 1)
            )
        expected.append(
            (service, minute, latency, previous_ewma, ewma_by_service[service])
        )

    assert_same_rows(smoothed_latency(events_df), expected)


def test_change_points_detect_sustained_shift_and_ignore_short_spike(spark):
    series = {
        "lasting": [100] * 8 + [300] * 6,
        "short": [100] * 7 + [900] * 2 + [100] * 7,
    }
    rows = [
        event(hour * HOUR, service=service, latency_ms=latency)
        for service, latencies in series.items()
        for hour, latency in enumerate(latencies)
    ]
    result_df = latency_change_points(create_events_df(spark, rows))
    assert collect_rows(result_df) == [("lasting", at(8 * HOUR), 1, 100, 300)]


def test_change_points_match_brute_force(spark, awkward_archive):
    rng = Random(9)
    step_events = [
        event(
            hour * HOUR,
            service=f"s{width}",
            latency_ms=hour // width * 3 + rng.randrange(3),
        )
        for width in range(4, 30)
        for hour in range(60)
    ]
    events_df = read_cleaned_events(spark, awkward_archive).unionByName(
        create_events_df(spark, step_events)
    )
    latencies_by_hour = group_by_key(
        ((e["service"], e["event_ts"].replace(minute=0)), e["latency_ms"])
        for e in get_records_with_latency(events_df)
    )
    series = group_by_key(
        (key[0], (key[1], median_low(latencies_by_hour[key])))
        for key in sorted(latencies_by_hour)
    )
    expected = [
        (service, *change_point)
        for service in series
        for change_point in brute_force.find_change_points(series[service])
    ]

    assert max(depth for _, _, depth, _, _ in expected) >= 3
    assert_same_rows(latency_change_points(events_df), expected)
