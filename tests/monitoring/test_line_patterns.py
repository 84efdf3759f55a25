"""The malformed lines in these tests are synthetic."""

from minutegauge.archive import read_archive_table
from minutegauge.monitoring.line_patterns import corrupt_line_patterns
from tests.building import at, event, create_raw_df
from tests.comparing import assert_same_rows, collect_records


def compute_line_patterns(spark, lines: list[str]):
    rows = [
        {"error_records": line, "extracted_ts": at(n)} for n, line in enumerate(lines)
    ]
    return corrupt_line_patterns(create_raw_df(spark, [*rows, event()]))


def test_lines_differing_only_in_values_share_a_pattern(spark):
    lines = [
        "WARN retry 3 of 5 for host-17",
        "WARN retry 1 of 9 for db2.local",
        '{"event_id": "a", "latency_ms": , "user_id": "Ann"}',
        '{"event_id":"b","service":"api","latency_ms":,"user_id":"B\\"o"}',
        '{"event_id": "a", "times',
        'ice": "api"}',
    ]
    assert_same_rows(
        compute_line_patterns(spark, lines).select("fault", "pattern", "line_count"),
        [
            ("not_json", "WARN <words> <#> <words> <#> <words> <#>", 2),
            ("broken_record", '{<fields>"latency_ms":,<fields>}', 2),
            ("end_cut_off", "{<start of a record>", 1),
            ("start_cut_off", "<rest of a record>}", 1),
        ],
    )


def test_pattern_reports_top_service_and_shortest_example_with_service(spark):
    lines = [
        '{"service": " API", "x',
        '{"service": "api", "xy',
        '{"service": "db"',
        "{",
    ]
    (pattern,) = collect_records(
        compute_line_patterns(spark, lines).drop("fault", "pattern")
    )
    assert pattern == {
        "line_count": 4,
        "first_seen": at(0),
        "last_seen": at(3),
        "min_length": 1,
        "max_length": 22,
        "service_count": 2,
        "top_service": "api",
        "top_service_lines": 2,
        "example": '{"service": "db"',
    }


def test_pattern_includes_end_of_long_line(spark):
    prefix = "word " * 50_000
    patterns_df = compute_line_patterns(
        spark, [prefix + "ERROR", prefix + "FATAL", ""]
    ).select("pattern")
    assert_same_rows(patterns_df, [("<words> ERROR",), ("<words> FATAL",), ("",)])


def test_small_set_of_patterns_covers_all_corrupt_lines(spark, medium_archive):
    raw_df = read_archive_table(spark, medium_archive)
    counts = [
        row["line_count"] for row in collect_records(corrupt_line_patterns(raw_df))
    ]
    assert sum(counts) == raw_df.filter("error_records IS NOT NULL").count()
    assert len(counts) * 10 < sum(counts)
