import math
from datetime import datetime
from statistics import fmean, median

import pytest
from pyspark.sql.functions import lit

from minutegauge import tidy_workspace
from minutegauge.archive import read_cleaned_events
from minutegauge.models.imputation import FailureModel, LatencyModel
from minutegauge.models.queries import latency_imputation, unknown_status_model
from tests.brute_force import is_error
from tests.building import event, create_events_df
from tests.comparing import assert_same_rows, collect_records, collect_rows

CUTOFF = datetime(2024, 3, 1)


def split(spark, archive: str, target: str) -> tuple[list[dict], list[tuple]]:
    """Return the training events and the IDs of the held-out or unlabeled events."""
    train_rows, inference_ids = [], []
    for row in collect_records(read_cleaned_events(spark, archive)):
        if row[target] is not None and row["event_ts"] < CUTOFF:
            train_rows.append(row)
        else:
            inference_ids.append((row["event_id"],))
    return train_rows, inference_ids


def test_latency_model_beats_median_baseline_on_held_out_events(spark, medium_archive):
    train_rows, inference_ids = split(spark, medium_archive, "latency_ms")
    predictions = collect_records(latency_imputation(spark, medium_archive))
    assert_same_rows([(row["event_id"],) for row in predictions], inference_ids)

    baseline = median(row["latency_ms"] for row in train_rows)
    labeled = [
        (r["latency_ms"], r["estimated_ms"])
        for r in predictions
        if r["latency_ms"] is not None
    ]
    loss = fmean(
        abs(math.log1p(estimate) - math.log1p(actual)) for actual, estimate in labeled
    )
    assert loss <= 0.75 * fmean(
        abs(math.log1p(baseline) - math.log1p(actual)) for actual, _ in labeled
    )


def test_failure_model_beats_error_rate_baseline_on_held_out_events(
    spark, medium_archive
):
    train_rows, inference_ids = split(spark, medium_archive, "status_code")
    predictions = collect_records(unknown_status_model(spark, medium_archive))
    assert_same_rows([(row["event_id"],) for row in predictions], inference_ids)

    error_rate = fmean(map(is_error, train_rows))
    labeled = [
        (r["is_error"], r["error_probability"])
        for r in predictions
        if r["is_error"] is not None
    ]
    brier_score = fmean((probability - label) ** 2 for label, probability in labeled)
    assert brier_score <= 0.5 * fmean((error_rate - label) ** 2 for label, _ in labeled)


@pytest.mark.parametrize("has_training", [True, False])
@pytest.mark.parametrize(
    "model, target, estimate, greatest",
    [
        (LatencyModel, "latency_ms", "estimated_ms", 1e12),
        (FailureModel, "status_code", "error_probability", 1),
    ],
)
def test_estimates_every_event_without_target_leakage(
    spark, awkward_archive, has_training, model, target, estimate, greatest
):
    fitted_model = model.fit(
        read_cleaned_events(spark, awkward_archive).filter(lit(has_training))
    )
    unseen_event = event(
        service="unseen", event_type="unseen", latency_ms=None, status_code=None
    )
    rows = [
        {**row, target: value}
        for row in (unseen_event, event())
        for value in (None, "200", "500")
    ]

    estimates = collect_rows(
        fitted_model.estimate(create_events_df(spark, rows)).select(
            "event_id", estimate
        )
    )

    assert len(estimates) == 6 and len(set(estimates)) == 2
    assert all(0 <= value <= greatest for _, value in estimates)


@pytest.mark.parametrize("model", [LatencyModel, FailureModel])
def test_saved_model_loads_after_workspace_cleanup(spark, small_archive, root, model):
    events_df = read_cleaned_events(spark, small_archive)
    with tidy_workspace(spark):
        fitted_model = model.fit(events_df)
        fitted_model.save(root)
        expected = collect_rows(fitted_model.estimate(events_df))
    assert_same_rows(model.load(spark, root).estimate(events_df), expected)


def test_high_cardinality_event_types_get_distinct_estimates(spark):
    rows = [
        event(event_type=f"t{n}", latency_ms=10 * n, status_code=None)
        for n in range(600)
    ]
    events_df = create_events_df(spark, rows)
    estimates = collect_rows(
        LatencyModel.fit(events_df).estimate(events_df).orderBy("latency_ms")
    )
    assert [row[-1] for row in estimates] == sorted({row[-1] for row in estimates})
