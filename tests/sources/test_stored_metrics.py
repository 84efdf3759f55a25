from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from minutegauge import health, lookup, read_stored_metrics
from minutegauge.schemas import STORED_METRICS
from minutegauge.session import overridden
from tests.building import write_file
from tests.comparing import assert_same_rows, collect_rows

HEADER = ",".join(STORED_METRICS.names)
ROW = "2024-03-01T10:00:00Z,api,4,12.5,4,0.25"


@pytest.mark.parametrize("table_format", ["csv", "parquet", "keyed"])
@pytest.mark.parametrize("has_folder", [False, True])
def test_unwritten_table_is_empty_and_passes_health_check(
    spark, root, table_format, has_folder
):
    if has_folder:
        Path(root).mkdir()
    metrics_df = read_stored_metrics(spark, root, table_format)
    assert collect_rows(lookup(metrics_df, "api", "2024-03-01")) == []
    assert collect_rows(health(metrics_df)) == [("ok", 0)]


def test_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    lines = [",".join(["note", *reversed(line.split(","))]) for line in (HEADER, ROW)]
    metrics_df = read_stored_metrics(spark, write_file(tmp_path / "metrics.csv", lines))
    assert collect_rows(metrics_df) == [tuple(ROW.split(","))]


def test_accepts_header_with_trailing_comma(spark, tmp_path):
    metrics_df = read_stored_metrics(
        spark, write_file(tmp_path / "metrics.csv", [HEADER + ",", ROW])
    )
    assert collect_rows(health(metrics_df)) == [("ok", 1)]
    assert collect_rows(lookup(metrics_df, "API")) == [
        ("2024-03-01T10:00:00Z", "api", 4, 12.5, 4, 25.0)
    ]


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    write_file(tmp_path / "a.csv", [HEADER, ROW])
    write_file(
        tmp_path / "b.csv",
        [",".join(reversed(line.split(","))) for line in (HEADER, ROW)],
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_stored_metrics(spark, str(tmp_path)).collect()


def test_each_read_returns_current_table_contents(spark, tmp_path):
    for rows in ([ROW], [ROW, ROW, ",,,,,"], []):
        path = write_file(tmp_path / "metrics.csv", [HEADER, *rows])
        assert collect_rows(health(read_stored_metrics(spark, path))) == [
            ("ok", len(rows))
        ]


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    lines = [f'2024-02-28 12:00:00,"a ""b"", c",{i},1.5,1,0' for i in range(300)]
    path = write_file(tmp_path / "metrics.csv", [HEADER, *lines])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        metrics_df = read_stored_metrics(spark, path, line_breaks=False)
        assert metrics_df.select(spark_partition_id()).distinct().count() > 4
        assert_same_rows(metrics_df, read_stored_metrics(spark, path))
