import math
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from minutegauge.archive import read_cleaned_events
from minutegauge.functions.times import HOUR, timestamp_literal
from minutegauge.models.k_means import k_means
from minutegauge.models.traffic import (
    forecast_hourly_requests,
    cluster_services_by_traffic,
)
from minutegauge.schemas import DOUBLE
from tests.brute_force import group_by_key
from tests.building import event, create_events_df, table
from tests.comparing import assert_same_rows, collect_rows

DAY = datetime(2024, 3, 1)


def test_forecast_covers_every_known_service_and_hour(spark, awkward_archive):
    events_df = read_cleaned_events(spark, awkward_archive)
    event_times = collect_rows(events_df.select("service", "event_ts"))
    hourly_counts = Counter(
        (service, minute.replace(minute=0)) for service, minute in event_times
    )

    def compute_baseline(service: str, hour: datetime) -> float:
        return fmean(
            hourly_counts[service, hour - timedelta(days)] for days in (1, 2, 3)
        )

    forecast_rows = collect_rows(forecast_hourly_requests(events_df, DAY))

    assert all(0 <= forecast < math.inf for *_, forecast in forecast_rows)
    assert_same_rows(
        [row[:4] for row in forecast_rows],
        [
            (
                service,
                hour,
                hourly_counts[service, hour],
                compute_baseline(service, hour),
            )
            for service in {service for service, minute in event_times if minute < DAY}
            for hour in (DAY.replace(hour=hour_of_day) for hour_of_day in range(24))
        ],
    )


def test_forecast_beats_baseline_without_data_leakage(spark, medium_archive):
    events_df = read_cleaned_events(spark, medium_archive)
    forecast_rows = collect_rows(forecast_hourly_requests(events_df, DAY))
    *_, actual, baseline, forecast = zip(*forecast_rows)
    assert math.dist(forecast, actual) < math.dist(baseline, actual)

    history_forecast_df = forecast_hourly_requests(
        events_df.filter(col("event_ts") < timestamp_literal(DAY)), DAY
    )
    assert_same_rows(
        history_forecast_df.drop("actual_requests"),
        [(*row[:2], *row[3:]) for row in forecast_rows],
    )


def test_services_are_assigned_to_nearest_centroid(spark, medium_archive):
    events_df = read_cleaned_events(spark, medium_archive)
    hours_by_service = group_by_key(
        collect_rows(events_df.select("service", F.hour("event_ts")))
    )
    profiles = {
        service: [event_hours.count(hour) / len(event_hours) for hour in range(24)]
        for service, event_hours in hours_by_service.items()
        if len(event_hours) >= 24
    }

    actual = collect_rows(cluster_services_by_traffic(events_df))

    members = group_by_key(
        (cluster, profiles[service]) for service, _, _, cluster, _ in actual
    )
    centroids = {
        cluster: list(map(fmean, zip(*members[cluster]))) for cluster in members
    }
    assert sorted(centroids) == [0, 1, 2, 3]
    assert sorted(row[0] for row in actual) == sorted(profiles)
    for service, request_count, peak_hour, cluster, distance in actual:
        profile = profiles[service]
        assert (request_count, peak_hour) == (
            len(hours_by_service[service]),
            profile.index(max(profile)),
        )
        assert distance == pytest.approx(math.dist(profile, centroids[cluster]))
        assert distance == pytest.approx(
            min(math.dist(profile, c) for c in centroids.values())
        )


@pytest.mark.parametrize("rhythms", [1, 2, 4])
def test_assigns_one_cluster_per_distinct_traffic_profile(spark, rhythms):
    peak_hours = {f"s{n}": n if n < rhythms else 0 for n in range(12)}
    rows = [event(hour * HOUR, service=name) for name, hour in peak_hours.items()] * 24
    clustered_df = cluster_services_by_traffic(create_events_df(spark, rows))
    pairs = set(collect_rows(clustered_df.select("peak_hour", "cluster")))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == rhythms


def test_forecast_beats_baseline_on_previous_day(spark, medium_archive):
    events_df = read_cleaned_events(spark, medium_archive)
    *_, actual, baseline, forecast = zip(
        *collect_rows(forecast_hourly_requests(events_df, DAY - timedelta(1), 2))
    )
    assert math.dist(forecast, actual) < math.dist(baseline, actual)


def test_k_means_converges_without_empty_clusters_after_poor_initialization(spark):
    values = [0.0, 1.0, 2.0, 10.0, 11.0, 30.0, 31.0, 70.0, 70.0, 75.0]
    points_df = table(spark, [([value],) for value in values], point=ArrayType(DOUBLE))

    clustered_df = k_means(
        points_df, "point", 4, start=[[0.0], [900.0], [901.0], [902.0]]
    )

    rows = collect_rows(clustered_df.select(col("point")[0], "cluster", "distance"))
    centroids = [
        fmean(members)
        for members in group_by_key((cluster, x) for x, cluster, _ in rows).values()
    ]
    assert len(centroids) == 4
    for value, _, distance in rows:
        assert distance == pytest.approx(
            min(abs(value - centroid) for centroid in centroids)
        )
