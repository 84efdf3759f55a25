import pytest

from minutegauge import InvalidLookup, lookup
from minutegauge.operators.lookup_log import compute_lookup_outcomes, get_lookup_results
from minutegauge.schemas import LOOKUP_REQUESTS
from tests.building import at, create_df, create_stored_metrics_df
from tests.comparing import assert_same_rows, collect_rows

# request_count uniquely identifies each row. Results are ordered by time, then service.
STORED_ROWS = [
    ("2024-03-01 10:00:00", "api", "1", "5", "1", "0"),
    ("2024-03-01T12:01:00+02:00", "API", "2", "5", "1", "0"),
    ("2024-03-01 10:02:00", " api", "3", "5", "1", "0"),
    ("never", "api", "4", "5", "1", "0"),
    ("2024-03-01 10:01:00", None, "5", "5", "1", "0"),
]
EXPECTED_RESULTS = {
    (None, None, None): [1, 2, 5, 3, 4],
    ("", "", ""): [1, 2, 5, 3, 4],
    ("Api", None, None): [1, 2, 4],
    (" api", None, None): [3],
    ("nobody", None, None): [],
    ("api", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z"): [1],
    ("api", "2024-03-01T10:00:01", None): [2],
    ("api", None, "20240301T1101+0100"): [1, 2],
    (None, "2024-03-01 10:01", "2024-03-02"): [2, 5, 3],
}
EXPECTED_ERRORS = {
    ("api", "soon", None): "invalid_datetime",
    ("api", None, " "): "invalid_datetime",
    ("api", "2024-03-02", "2024-02-30"): "invalid_datetime",
    ("api", "2024-03-01T10:00Z", "2024-03-01T11:00+02:00"): "reversed_range",
}


@pytest.mark.parametrize("arguments", EXPECTED_RESULTS, ids=str)
def test_lookup_returns_rows_matching_all_filters(spark, arguments):
    result_df = lookup(create_stored_metrics_df(spark, STORED_ROWS), *arguments)
    assert [
        count for (count,) in collect_rows(result_df.select("request_count"))
    ] == EXPECTED_RESULTS[arguments]


@pytest.mark.parametrize("arguments", EXPECTED_ERRORS, ids=str)
def test_invalid_time_bounds_raise_with_reason(spark, arguments):
    with pytest.raises(InvalidLookup) as exc_info:
        lookup(create_stored_metrics_df(spark, STORED_ROWS), *arguments)
    assert exc_info.value.outcome == EXPECTED_ERRORS[arguments]


def test_lookup_rounds_metrics_converts_rate_to_percent_and_defaults_to_zero(spark):
    expected_by_input = {
        (" +3 ", "2.675", "3", str(2 / 3)): (3, 2.67, 3, 66.67),
        ("2.0", "NaN", None, "4%"): (0, 0.0, 0, 0.0),
        ("-1", "-inf", "x", "1.5"): (-1, float("-inf"), 0, 150.0),
    }
    stored_df = create_stored_metrics_df(
        spark, [("noon", "", *measures) for measures in expected_by_input]
    )
    assert collect_rows(lookup(stored_df)) == sorted(
        ("noon", None, *expected) for expected in expected_by_input.values()
    )


def test_batch_lookup_matches_individual_lookups(spark):
    stored_df = create_stored_metrics_df(spark, STORED_ROWS)
    request_log = [
        (request_id, at(), *args)
        for request_id, args in enumerate([*EXPECTED_RESULTS, *EXPECTED_ERRORS])
    ]
    requests_df = create_df(
        spark,
        [dict(zip(LOOKUP_REQUESTS.names, row)) for row in request_log],
        LOOKUP_REQUESTS,
    )
    outcomes = [
        ("ok", len(counts), sum(counts)) for counts in EXPECTED_RESULTS.values()
    ]
    outcomes += [(reason, None, None) for reason in EXPECTED_ERRORS.values()]

    assert_same_rows(
        compute_lookup_outcomes(requests_df, stored_df),
        [(request_id, *outcome) for request_id, outcome in enumerate(outcomes)],
    )
    assert_same_rows(
        get_lookup_results(requests_df, stored_df),
        [
            (request_id, *row)
            for request_id, (service, *bounds) in enumerate(EXPECTED_RESULTS)
            if service
            for row in collect_rows(lookup(stored_df, service, *bounds))
        ],
    )
