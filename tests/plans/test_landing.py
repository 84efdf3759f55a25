from datetime import date
from pathlib import Path

from minutegauge import Outputs
from minutegauge.plans import landing
from tests.building import (
    at,
    get_data_file_mtimes,
    event,
    make_event_line,
    make_file_rows,
    create_lines_df,
    create_raw_df,
)
from tests.comparing import assert_same_rows, collect_rows

# Synthetic test data, including the malformed line.
LINE = make_event_line(-9000)
LINES = [
    *make_file_rows(
        "a", [LINE, LINE, "", "not json", f"[{LINE}, {LINE}]"], landed_at=at(59)
    ),
    *make_file_rows("b", [LINE], landed_at=at(12 * 60)),
]
EXPECTED_PARTITION_STATS = [
    (date(2024, 2, 28), 12, 1, 5, 1),
    (date(2024, 2, 29), 0, 1, 1, 0),
]


def test_landing_retry_completes_partial_run_without_rewriting_files(spark, root):
    landing.land_lines(create_lines_df(spark, LINES[:1]), root)
    partial_mtimes = get_data_file_mtimes(root)
    landing.land_lines(create_lines_df(spark, LINES), root)
    complete_mtimes = get_data_file_mtimes(root)
    landing.land_lines(create_lines_df(spark, LINES), root)
    landing.land_lines(create_lines_df(spark, []), root)

    assert_same_rows(landing.summarize_store(spark, root), EXPECTED_PARTITION_STATS)
    assert (
        partial_mtimes.items()
        < complete_mtimes.items()
        == get_data_file_mtimes(root).items()
    )
    assert {str(file.parent.relative_to(root)) for file in complete_mtimes} == {
        "ingest_date=2024-02-28/ingest_hour=12",
        "ingest_date=2024-02-29/ingest_hour=0",
    }


def test_replay_prunes_partitions_outside_requested_range(spark, root, tmp_path):
    ingest_minutes = (-1, 29, 30, 119, 120)
    landing.land_raw(
        create_raw_df(spark, [event(-500, extracted_ts=at(m)) for m in ingest_minutes]),
        root,
    )
    for hour in (11, 14):
        for file in Path(root).glob(f"*/ingest_hour={hour}/part-*"):
            # Corrupt the file so the replay fails if it reads this partition.
            file.write_bytes(b"not parquet")
    mtimes_before = get_data_file_mtimes(root)
    outputs = Outputs(str(tmp_path / "replay"))

    landing.replay(spark, root, at(30), at(120), outputs)

    assert collect_rows(outputs.read(spark, "aggregated_metrics")) == [
        (at(-500), "api", 2, 100, 2, 0)
    ]
    assert get_data_file_mtimes(root) == mtimes_before


def test_land_raw_rerun_preserves_duplicate_counts(spark, root):
    rows = [event(user_id=None)] * 3 + [event(60)]
    for batch in (rows[:1], rows, rows):
        landing.land_raw(create_raw_df(spark, batch), root)
    assert_same_rows(
        landing.read_ingested(spark, root, at(0), at(99)), create_raw_df(spark, rows)
    )
