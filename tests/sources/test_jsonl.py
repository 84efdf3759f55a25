"""Tests for the JSONL readers. The malformed lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from minutegauge.operators.records import parse_string_records
from minutegauge.schemas import EVENT_FIELDS
from minutegauge.session import overridden
from minutegauge.sources import jsonl
from minutegauge.sources.queries import jsonl_declared_schema, jsonl_scan
from tests.awkward import EDGE_CASE_LINES
from tests.building import make_event_line, write_file
from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    collect_records,
    collect_rows,
)

MALFORMED_LINE = '{"event_id": "cut off'
NULL_FIELDS = dict.fromkeys(EVENT_FIELDS)


@pytest.fixture
def mixed_file(tmp_path) -> str:
    return write_file(
        tmp_path / "in.jsonl", ['{"event_id": "a"}', "", "  ", MALFORMED_LINE]
    )


def test_preserves_malformed_lines_and_skips_blank_lines(spark, mixed_file):
    assert collect_records(jsonl.read_events(spark, mixed_file)) == [
        {**NULL_FIELDS, "event_id": "a", "error_records": None},
        {**NULL_FIELDS, "error_records": MALFORMED_LINE},
    ]


def test_corrupt_record_column_name_is_configurable(spark, mixed_file):
    df = jsonl.read_events(spark, mixed_file, malformed_column="junk")
    assert df.columns == [*EVENT_FIELDS, "junk"]
    assert collect_rows(df.select("event_id", "junk")) == [
        ("a", None),
        (None, MALFORMED_LINE),
    ]


def test_skip_policy_is_unaffected_by_column_pruning(spark, mixed_file):
    df = jsonl.read_events(spark, mixed_file, "skip")
    assert df.count() == 1
    assert collect_rows(df.select("user_id")) == [(None,)]


def test_fail_policy_raises_on_malformed_line(spark, mixed_file):
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        jsonl.read_events(spark, mixed_file, "fail").collect()


def test_rejects_unknown_policy(spark, mixed_file):
    with pytest.raises(ValueError, match="keep, skip, fail"):
        jsonl.read_events(spark, mixed_file, "PERMISSIVE")


@pytest.mark.parametrize(
    "read", [jsonl.read_events, jsonl.read_events_inferred, jsonl.read_lines]
)
def test_missing_input_path_raises(spark, root, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, root)


def test_preserves_raw_text_on_type_mismatch(spark, tmp_path):
    line = (
        '{"event_id": 17,\r"Service": "x", "event_type": " \\u00e4\\n",'
        ' "latency_ms": 1.2e3, "user_id": [1]}'
    )
    (record,) = collect_records(
        jsonl.read_events(spark, write_file(tmp_path / "in.jsonl", [line]))
    )
    assert {name: value for name, value in record.items() if value is not None} == {
        "event_id": "17",
        "event_type": " ä\n",
        "latency_ms": "1.2e3",
        "user_id": "[1]",
    }


def test_partially_parsed_line_has_null_event_fields(spark, tmp_path):
    lines = [
        make_event_line()[:-2] + "\\q}",
        f"[{make_event_line()}, {make_event_line()}, 1]",
    ]
    df = jsonl.read_events(spark, write_file(tmp_path / "in.jsonl", lines))
    assert collect_records(df) == [
        {**NULL_FIELDS, "error_records": line} for line in lines
    ]


def test_parse_string_records_matches_file_reader(spark, tmp_path):
    values = [
        "12e45678",
        "1.50",
        "1.20e3",
        "-0",
        "9" * 40,
        '[ 1.0,"]\\"" ]',
        '{"é\\u00e9":\t{ }}',
    ]
    records = [
        f'{{"x": [{{}}], "event_id" : {value} , "user_id": "1.50"}}' for value in values
    ]
    bom_lines = [
        f"\ufeff{line}"
        for line in (make_event_line(), "", " ", "{cut", "\ufeff{}", records[0])
    ]
    lines = [
        *EDGE_CASE_LINES,
        f"[{make_event_line()}, {make_event_line(1)}]",
        f"[{', '.join(records)}]",
    ]
    path = write_file(tmp_path / "in.jsonl", lines + records + bom_lines)
    from_files_df = jsonl.read_events(spark, path)
    from_lines_df = parse_string_records(jsonl.read_lines(spark, path))
    assert_same_rows(from_lines_df.select(*from_files_df.columns), from_files_df)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in "ab":
        write_file(tmp_path / name, [f"{name} {line_no}" for line_no in range(1, 301)])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        lines = collect_records(jsonl.read_lines(spark, str(tmp_path)))
    assert len(lines) == 600
    assert all(
        line["line_text"] == f"{line['file_name'][-1]} {line['line_no']}"
        for line in lines
    )


def test_line_numbering_scans_files_once(spark, tmp_path):
    """A second scan could use different input splits if executors are added or removed."""
    lines_df = jsonl.read_lines(
        spark, write_file(tmp_path / "in.jsonl", ["first", "second"])
    )
    assert "Scan text" not in get_query_plan(lines_df)
    assert_same_rows(
        lines_df.select("line_no", "line_text"), [(1, "first"), (2, "second")]
    )


def test_schema_inference_finds_undeclared_fields(spark, tmp_path):
    lines = [
        '{"event_id": "a", "latency_ms": 5, "client": {"os": "x"}, "a.b": true}',
        MALFORMED_LINE,
    ]
    inferred_df = jsonl.read_events_inferred(
        spark, write_file(tmp_path / "in.jsonl", lines)
    )
    assert dict(inferred_df.dtypes)["latency_ms"] == "bigint"

    packed_df = jsonl.pack_undeclared_fields(inferred_df)
    assert collect_rows(
        packed_df.select("latency_ms", "user_id", "error_records", "other_fields")
    ) == [
        ("5", None, None, '{"a.b":true,"client":{"os":"x"}}'),
        (None, None, MALFORMED_LINE, "{}"),
    ]


def test_empty_string_in_numeric_field_is_not_malformed(spark, tmp_path):
    lines = ['{"event_id": "a", "n": 5}', '{"event_id": "b", "n": ""}', MALFORMED_LINE]
    inferred_df = jsonl.read_events_inferred(
        spark, write_file(tmp_path / "in.jsonl", lines)
    )
    assert collect_rows(inferred_df.select("event_id", "n", "error_records")) == [
        ("a", 5, None),
        ("b", None, None),
        (None, None, MALFORMED_LINE),
    ]


def test_inferred_and_declared_schemas_return_same_records(spark, awkward_archive):
    string_columns = [
        "event_id",
        "timestamp",
        "service",
        "event_type",
        "user_id",
        "error_records",
    ]
    assert_same_rows(
        jsonl_scan(spark, awkward_archive).select(*string_columns),
        jsonl_declared_schema(spark, awkward_archive).select(*string_columns),
    )


def test_schema_inference_renames_field_colliding_with_corrupt_record_column(
    spark, tmp_path
):
    lines = ['{"event_id": "a", "error_records": 3}', '[{"event_id": "b"},null]']
    inferred_df = jsonl.read_events_inferred(
        spark, write_file(tmp_path / "in.jsonl", lines)
    )
    packed_df = jsonl.pack_undeclared_fields(inferred_df)
    assert collect_rows(
        packed_df.select("event_id", "error_records", "other_fields")
    ) == [
        ("a", None, '{"sender_error_records":3}'),
        (None, lines[1], "{}"),
    ]


def test_schema_inference_preserves_lines_when_all_are_malformed(spark, tmp_path):
    inferred_df = jsonl.read_events_inferred(
        spark, write_file(tmp_path / "in.jsonl", [MALFORMED_LINE])
    )
    assert collect_records(inferred_df) == [{"error_records": MALFORMED_LINE}]
