import csv
import shutil
from datetime import datetime
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from minutegauge.schemas import DOUBLE, TIMESTAMP, INT, STRING
from minutegauge.sources import replacing
from minutegauge.sources.tables import (
    append_table,
    read_table,
    write_and_read_table,
    write_table,
)
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows

SPECIAL_CHARS = '",\\\n\r \t#\x00\ufeff\u2028𝄞a'
TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product(SPECIAL_CHARS, repeat=length)
]


@pytest.mark.parametrize("table_format", ["csv", "parquet"])
def test_edge_case_strings_round_trip(spark, root, table_format):
    rows = [(text, text) for text in [*TEXTS, "null", "NaN", "x" * 100_000]] + [
        ("first", "last")
    ]
    stored_df = write_and_read_table(
        table(spark, rows, first=STRING, last=STRING), root, table_format
    )
    assert_same_rows(stored_df, rows)


@pytest.mark.parametrize("table_format", ["csv", "parquet"])
def test_numbers_and_timestamps_round_trip_exactly(spark, root, table_format):
    rows = [
        (2**31 - 1, 1 / 3, datetime(2024, 2, 29, 23, 59, 59, 999_999)),
        (0, 5e-324, datetime(1, 1, 1)),
        (-1, 2e23, datetime(9999, 12, 31, 23, 59)),
        (None, None, None),
    ]
    stored_df = write_and_read_table(
        table(spark, rows, n=INT, x=DOUBLE, time=TIMESTAMP), root, table_format
    )
    assert set(collect_rows(stored_df)) == set(rows)


@pytest.mark.parametrize("table_format, stored_as", [("csv", None), ("parquet", "")])
def test_only_parquet_distinguishes_empty_string_from_null(
    spark, root, table_format, stored_as
):
    stored_df = write_and_read_table(
        table(spark, [("", None)], a=STRING, b=STRING), root, table_format
    )
    assert collect_rows(stored_df) == [(stored_as, None)]


def test_csv_output_is_readable_by_standard_parser(spark, root):
    rows = [(' a,"b"\nc', None, datetime(2024, 3, 1, 10))]
    write_table(table(spark, rows, text=STRING, n=INT, time=TIMESTAMP), root, "csv")
    (csv_path,) = Path(root).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        header, row = csv.reader(csv_file)
    assert (header, row) == (
        ["text", "n", "time"],
        [' a,"b"\nc', "", "2024-03-01 10:00:00"],
    )


def test_write_replaces_table_unless_overwrite_is_disabled(spark, root):
    write_table(table(spark, [(1,)], n=INT), root)
    assert collect_rows(write_and_read_table(table(spark, [(2,)], n=INT), root)) == [
        (2,)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(table(spark, [(3,)], n=INT), root, overwrite=False)


def test_append_does_not_commit_temporary_files_from_killed_job(spark, root, tmp_path):
    df = table(spark, [(1,)], n=INT)
    write_table(df, str(tmp_path / "killed"))
    shutil.copytree(
        tmp_path / "killed", f"{root}/_temporary/0/task_202403010000_0001_m_000000"
    )

    append_table(df, root)

    assert collect_rows(read_table(spark, root, df.schema)) == [(1,)]


def test_old_rows_remain_readable_after_failed_table_swap(spark, root):
    old_df = table(spark, [(1,)], n=INT)
    new_df = table(spark, [(2,)], n=INT)
    original_move = replacing.move
    write_table(old_df, root)

    def fail_before_publish(session, source: str, target: str) -> None:
        if target == root:
            raise OSError("stopped for the test")
        original_move(session, source, target)

    with mock.patch.object(replacing, "move", fail_before_publish), pytest.raises(
        OSError
    ):
        write_table(new_df, root)

    assert collect_rows(read_table(spark, root, old_df.schema)) == [(1,)]
    assert collect_rows(write_and_read_table(new_df, root)) == [(2,)]
