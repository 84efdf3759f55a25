"""The malformed lines in these tests are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import to_json

from minutegauge.plans import ingest
from tests.building import (
    at,
    make_event_line,
    make_file_rows,
    create_lines_df,
    write_file,
)
from tests.comparing import assert_same_rows, collect_rows

MALFORMED_LINE = '{"event_id": '


def test_strict_load_rejects_entire_file_with_malformed_line(spark, root):
    lines = [
        *make_file_rows("good", [make_event_line(latency_ms="slow"), "", "[{}, {}]"]),
        *make_file_rows("bad", [make_event_line(), "", MALFORMED_LINE, MALFORMED_LINE]),
        *make_file_rows("blank", [" "]),
    ]
    file_status_df = ingest.load_strict(create_lines_df(spark, lines), root)

    assert_same_rows(
        file_status_df,
        [("good", True, None, 3), ("bad", False, 3, 0), ("blank", True, None, 0)],
    )
    assert (
        collect_rows(spark.read.parquet(f"{root}/raw_events").select("file_name"))
        == [("good",)] * 3
    )


def test_typed_load_quarantines_invalid_records_once_with_source_line(spark, root):
    reason_by_line = {
        MALFORMED_LINE: "malformed_line",
        make_event_line(status_code="200"): "wrong_type_status_code",
        make_event_line(latency_ms=2**31): "wrong_type_latency_ms",
        f"[{make_event_line(latency_ms=-5)}, {make_event_line(user_id=7)}]": "wrong_type_user_id",
    }
    lines_df = create_lines_df(spark, make_file_rows("in", reason_by_line))
    ingest.load_typed(lines_df, root)

    assert collect_rows(ingest.load_typed(lines_df, root).select("latency_ms")) == [
        (-5,)
    ]
    quarantine_df = spark.read.parquet(f"{root}/quarantine")
    assert_same_rows(
        quarantine_df.select("line_text", "reason"), reason_by_line.items()
    )


def test_open_schema_load_preserves_all_fields_and_malformed_lines(
    spark, root, tmp_path
):
    record = '{"Zone":1,"tags":["a",{"b":null}],"zone":"x"}'
    stored_df = ingest.load_open(
        spark, write_file(tmp_path / "in.jsonl", [record, MALFORMED_LINE]), root
    )
    assert_same_rows(
        stored_df.select(to_json("record"), "error_records"),
        [(record, None), (None, MALFORMED_LINE)],
    )


@pytest.mark.parametrize("load", [ingest.load_open, ingest.load_versions])
def test_missing_input_path_raises(spark, root, load):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load(spark, f"{root}/absent", root)


def test_versioned_load_unifies_known_schemas_and_quarantines_other_lines(
    spark, root, tmp_path
):
    v1_fields = {"id": "A", "svc": "API", "kind": "call", "status": 500, "user": "Ann"}
    unknown_version_line = json.dumps({"schema_version": 4, "anything": "new"})
    lines = [
        json.dumps(
            {
                "schema_version": 1,
                "epoch_ms": 1709121659999,
                "latency_us": 1999,
                **v1_fields,
            }
        ),
        make_event_line(event_id="b", zone="ignored"),
        make_event_line(event_id="c", schema_version="3", zone=" North", attempt="2"),
        unknown_version_line,
        MALFORMED_LINE,
    ]
    assert_same_rows(
        ingest.load_versions(spark, write_file(tmp_path / "in.jsonl", lines), root),
        [
            (1, "a", "api", "call", 1, 500, "Ann", at(0), None, None),
            (2, "b", "api", "call", 100, 200, "Ann", at(0), None, None),
            (3, "c", "api", "call", 100, 200, "Ann", at(0), " North", 2),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{root}/quarantine").select("line_text", "reason"),
        [(unknown_version_line, "unknown_version"), (MALFORMED_LINE, "malformed_line")],
    )
