import json
from collections.abc import Callable
from pathlib import Path

import pytest

from minutegauge.catalog import named_queries
from minutegauge.cli import BAD_REQUEST, main
from minutegauge.schemas import STORED_METRICS
from tests.building import (
    at,
    get_data_file_mtimes,
    event,
    make_event_line,
    create_raw_df,
    write_file,
)
from tests.comparing import collect_rows


@pytest.fixture
def run(spark, capsys) -> Callable[..., str]:
    """Return a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args: str) -> str:
        assert main(args) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inbox(tmp_path) -> str:
    # All data is synthetic, including the malformed line.
    lines = [
        make_event_line(0, event_id="a"),
        make_event_line(0, status_code=500),
        make_event_line(9),
        "{broken",
    ]
    return str(Path(write_file(tmp_path / "inbox" / "events.jsonl", lines)).parent)


def test_refreshed_metrics_support_health_lookup_and_migrate(spark, run, inbox, root):
    metrics_path = f"{root}/silver/aggregated_metrics"

    summary = json.loads(run("refresh", inbox, root, "--run-log", f"{root}/log"))
    output = run(
        "lookup", metrics_path, "--service", "API", "--to", "2024-02-28T12:05Z"
    )
    run("migrate", metrics_path, f"{root}/typed")

    assert (summary["raw_count"], summary["clean_count"], summary["metric_count"]) == (
        4,
        3,
        2,
    )
    assert collect_rows(spark.read.parquet(f"{root}/log").select("status")) == [
        ("succeeded",)
    ]
    assert json.loads(run("health", metrics_path)) == {
        "status": "ok",
        "metrics_rows": 2,
    }
    assert "12:00:00" in output and "50.0" in output and "12:09:00" not in output
    assert spark.read.parquet(f"{root}/typed/minute_metrics").count() == 2


@pytest.mark.parametrize(
    "command, metrics",
    [
        (["append", "--date", "2024-02-28"], "minute_metrics"),
        (["stream"], "silver/aggregated_metrics"),
    ],
)
def test_incremental_metrics_support_lookup(spark, run, inbox, root, command, metrics):
    run(*command, inbox, root)
    run(*command, inbox, root)
    run(
        "lookup", f"{root}/{metrics}", "--format", "keyed", "--output", f"{root}/answer"
    )

    assert sorted(collect_rows(spark.read.parquet(f"{root}/answer"))) == [
        ("2024-02-28 12:00:00", "api", 2, 100.0, 2, 50.0),
        ("2024-02-28 12:09:00", "api", 1, 100.0, 1, 0.0),
    ]


def test_watch_consumes_bronze_layer_written_by_stream(run, inbox, root):
    run("stream", inbox, root)
    run("watch", f"{root}/bronze/raw_events", f"{root}/live", "--job", "latest-metrics")
    output = run("lookup", f"{root}/live/latest_metrics", "--format", "keyed")
    assert "12:09:00" in output and "12:00:00" not in output


def test_backfill_reports_restated_minutes(run, inbox, root, tmp_path):
    correction_path = write_file(
        tmp_path / "fix.jsonl", [make_event_line(9, event_id="a")]
    )
    run("backfill", inbox, root, "--initial")
    assert json.loads(run("backfill", correction_path, root)) == {
        "batch": 1,
        "restated_minutes": 2,
    }


def test_files_landed_twice_are_replayed_once(run, inbox, root):
    run("land", inbox, f"{root}/store")
    run("land", inbox, f"{root}/store")
    output = run(
        "replay", f"{root}/store", root, "--start", "2000-01-01", "--end", "3000-01-01"
    )
    assert json.loads(output)["raw_count"] == 4


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("load --policy strict", "raw_events", 0),
        ("load --policy typed", "typed_events", 3),
        ("load --policy open", "records", 4),
        ("load --policy versions", "cleaned_events", 3),
        ("quarantine", "malformed_lines", 1),
    ],
)
def test_load_commands_overwrite_target_table(
    spark, run, inbox, root, command, table, rows
):
    run(*command.split(), inbox, root)
    run(*command.split(), inbox, root)
    assert spark.read.parquet(f"{root}/{table}").count() == rows


def test_named_query_runs_on_archive_built_from_input_files(spark, run, inbox, root):
    run("archive", inbox, root)
    run("query", "run_summary", root, "--output", f"{root}/result")
    assert collect_rows(spark.read.parquet(f"{root}/result")) == [(4, 3, 1, 0, 0, 0, 2)]


def test_named_query_accepts_parameters_and_leaves_no_checkpoints(
    spark, run, small_archive, root
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_data_file_mtimes(checkpoint_dir)

    run(
        "query",
        "query_metrics",
        small_archive,
        "--set",
        "service=Basket",
        "--output",
        root,
    )

    assert {
        service.lower() for _, service, *_ in collect_rows(spark.read.parquet(root))
    } == {"basket"}
    assert get_data_file_mtimes(checkpoint_dir) == mtimes_before


@pytest.mark.parametrize("setting", ["colour=red", "service"])
def test_invalid_parameter_exits_with_usage_error(root, setting):
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "query_metrics", root, "--set", setting])
    assert exc_info.value.code == BAD_REQUEST


@pytest.mark.usefixtures("spark")
def test_missing_input_and_invalid_time_bound_report_errors(root, capsys):
    assert main(["refresh", f"{root}/absent", root]) == BAD_REQUEST
    assert "no input at" in capsys.readouterr().err
    assert main(["lookup", root, "--from", "soon"]) == BAD_REQUEST
    assert "ISO 8601" in capsys.readouterr().err
    assert not Path(root).exists()


def test_list_shows_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(named_queries())


def test_lookup_prints_all_matches_in_chronological_order(run, tmp_path):
    timestamps = [
        str(at(m)) if m % 2 else f"{at(m + 60).isoformat()}+01:00" for m in range(200)
    ]
    lines = [f"{timestamp},api,1,1.0,1,0.0" for timestamp in timestamps]
    header = ",".join(STORED_METRICS.names)
    metrics_path = write_file(tmp_path / "metrics.csv", [header, *reversed(lines)])

    assert run("lookup", metrics_path, "--no-line-breaks").splitlines() == [
        header,
        *lines,
    ]
    assert run("lookup", metrics_path, "--show", "3").count("api") == 3


def test_on_time_metrics_can_be_closed(spark, run, root):
    create_raw_df(spark, [event()]).write.parquet(f"{root}/raw")
    run("watch", f"{root}/raw", root, "--job", "on-time-metrics", "--close")
    assert spark.read.parquet(f"{root}/minute_metrics").count() == 1


def test_repair_recovers_rejected_events_and_retain_expires_old_events(
    run, root, tmp_path
):
    input_path = write_file(
        tmp_path / "in.jsonl",
        [make_event_line(), make_event_line(timestamp=1709121600)],
    )
    run("repair", root, "--load", input_path)
    assert json.loads(run("repair", root)) == {"recovered": 1}

    output = run(
        "retain", input_path, root, "--date", "2024-02-28", "--keep-from", "2024-03-01"
    )
    assert json.loads(output) == {"obsolete_folders": []}
    assert get_data_file_mtimes(f"{root}/summaries") and not get_data_file_mtimes(
        f"{root}/events"
    )
