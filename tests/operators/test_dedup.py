import re
from itertools import product

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from minutegauge.catalog import named_queries
from minutegauge.operators import dedup
from minutegauge.operators.dedup import (
    deduplicate,
    deduplicated_metrics,
    find_duplicate_ids,
)
from minutegauge.operators.queries import dedup_events, dedup_minute_metrics
from tests.building import (
    at,
    event,
    create_events_df,
    create_raw_df,
    write_archive,
    write_raw_files,
)
from tests.comparing import (
    assert_same_rows,
    new_job_group,
    get_query_plan,
    collect_rows,
    run_statement,
    count_tasks_per_stage,
)


@pytest.fixture
def small_batches(short_of_cores) -> SparkSession:
    """Return a session that splits even small inputs into multiple Arrow batches."""
    short_of_cores.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    return short_of_cores


@pytest.mark.parametrize("latest_wins, winner", [(False, "first"), (True, "last")])
def test_deduplicate_considers_only_valid_records(spark, latest_wins, winner):
    duplicates = [
        event(event_id="a", service="", extracted_ts=at(1)),
        event(9, event_id=" A", service="first", extracted_ts=at(2)),
        event(0, event_id="a ", service="last", extracted_ts=at(9000)),
        event(event_id="a", timestamp="soon", extracted_ts=at(9001)),
    ]
    deduped_df = deduplicate(create_events_df(spark, duplicates), latest_wins)
    assert collect_rows(deduped_df.select("event_id", "service")) == [("a", winner)]


def test_tie_break_sorts_ascending_nulls_last_and_keeps_whole_record(spark):
    field_values = [(None, 200, "A"), (10, 200, "A"), (9, None, "A"), (9, 500, None)]
    duplicates = [
        event(event_id="a", latency_ms=m, status_code=s, user_id=u)
        for m, s, u in field_values
    ]
    deduped_df = deduplicate(create_events_df(spark, duplicates))
    assert collect_rows(deduped_df.select("latency_ms", "status_code", "user_id")) == [
        (9, 500, None)
    ]


def test_duplicates_equal_after_normalization_do_not_conflict(spark):
    rows = [
        event(event_id="resent"),
        event(
            event_id="RESENT", timestamp="2024-02-28 13:00:00+01:00", latency_ms="100.0"
        ),
        event(0.0, event_id="conflict"),
        event(0.5, event_id="conflict"),
        event(event_id="single"),
    ]
    report_df = find_duplicate_ids(create_events_df(spark, rows)).select(
        "event_id", "copies", "variants"
    )
    assert_same_rows(report_df, [("resent", 2, 1), ("conflict", 2, 2)])


def test_metrics_keep_minute_with_only_dropped_duplicates(spark):
    events_df = create_events_df(
        spark, [event(0, event_id="a"), event(1, event_id="a")]
    )
    assert_same_rows(
        deduplicated_metrics(events_df),
        [(at(0), "api", 1, 100.0, 1, 0.0, 0), (at(1), "api", 0, None, 0, None, 1)],
    )


@pytest.mark.parametrize("files, tasks", [(15, 1), (30, 2), (60, 4)])
def test_sort_task_count_scales_with_input_size(short_of_cores, tmp_path, files, tasks):
    write_raw_files(
        tmp_path / "raw_events.parquet", [event(n, event_id="a") for n in range(files)]
    )

    with new_job_group(short_of_cores) as job_group:
        deduped_rows = collect_rows(
            dedup_events(short_of_cores, str(tmp_path)).select("event_id", "event_ts")
        )

    assert count_tasks_per_stage(short_of_cores, job_group)[0] == tasks
    assert deduped_rows == [("a", at(0))]


def test_preserves_configured_max_partition_bytes(short_of_cores):
    short_of_cores.conf.set("spark.sql.files.maxPartitionBytes", "64MB")
    deduplicate(create_events_df(short_of_cores, [event()]))
    assert short_of_cores.conf.get("spark.sql.files.maxPartitionBytes") == "64MB"


def test_sort_size_is_bounded_with_large_splits_and_few_shuffle_partitions(
    short_of_cores, tmp_path
):
    short_of_cores.conf.set("spark.sql.files.maxPartitionBytes", "128MB")
    short_of_cores.conf.set("spark.sql.shuffle.partitions", "1")
    # Write a single 40 MB row group using synthetic user IDs of 1 KB each.
    ids_df = short_of_cores.range(40_000, numPartitions=1).selectExpr(
        "string(id % 30000) AS event_id", "lpad(id, 1000, '0') AS user_id"
    )
    raw_df = ids_df.crossJoin(
        create_raw_df(short_of_cores, [event()]).drop(*ids_df.columns)
    )
    raw_df.coalesce(1).write.parquet(
        str(tmp_path / "raw_events.parquet"), compression="none"
    )

    deduped_df = dedup_events(short_of_cores, str(tmp_path))

    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", get_query_plan(deduped_df), re.M
    ) == ["Exchange", "Sort"]
    partition_ids, user_ids = zip(
        *collect_rows(
            deduped_df.select(spark_partition_id(), col("user_id").cast("int"))
        )
    )
    assert [round(partition_ids.count(pid), -3) for pid in set(partition_ids)] == [
        10_000
    ] * 3
    assert sorted(user_ids) == list(range(30_000))


@pytest.mark.parametrize(
    "name",
    [
        "dedup_events",
        "dedup_minute_metrics",
        "backfill_upsert_events",
        "backfill_refresh_metrics",
    ],
)
def test_results_match_sql_with_many_sort_partitions(
    small_batches, awkward_archive, monkeypatch, name
):
    monkeypatch.setattr(dedup, "SORTABLE_BYTES", 4096)
    result_df = named_queries()[name](small_batches, awkward_archive)
    assert_same_rows(result_df, run_statement(name, awkward_archive))


def test_map_side_dedup_emits_hot_key_once_per_task(small_batches):
    rows = [event(-n, event_id="hot") if n % 3 == 0 else event(n) for n in range(300)]
    events_df = create_events_df(small_batches, rows).coalesce(1)

    deduped_df = dedup.deduplicate_map_side(
        events_df.select("event_id", dedup.dedup_rank_struct().alias("copy"))
    )

    assert collect_rows(
        deduped_df.filter("event_id = 'hot'").select("copy.event_time")
    ) == [(at(-297),)]
    assert deduped_df.count() == 201


def test_map_side_dedup_preserves_order_of_unique_records(small_batches):
    ids = [str(n * 7 % 25) for n in range(25)]
    events_df = create_events_df(
        small_batches, [event(event_id=event_id) for event_id in ids]
    ).coalesce(1)

    deduped_df = dedup.deduplicate_map_side(
        events_df.select("event_id", dedup.dedup_rank_struct().alias("copy"))
    )

    assert collect_rows(deduped_df.select("event_id")) == list(zip(ids))


@pytest.mark.parametrize("latest_wins", [False, True])
def test_map_side_dedup_ranking_matches_spark_ordering(small_batches, latest_wins):
    values_by_column = {
        "extracted_ts": [None, at(-9), at(9)],
        "latency_ms": [None, 9, 10],
        "status_code": [None, 500],
        "user_id": [None, "Z", "a", "\uff5e", "\U0001f600"],
    }
    variants = [
        {name: value} for name, values in values_by_column.items() for value in values
    ]
    pairs = enumerate(product(variants, repeat=2))
    rows = [
        event(event_id=pair_id, **fields) for pair_id, pair in pairs for fields in pair
    ]
    events_df = create_events_df(small_batches, rows).coalesce(1)
    events_df = events_df.withColumn("event_id", nullif("event_id", lit("1")))
    candidates_df = events_df.select(
        "event_id", dedup.dedup_rank_struct(latest_wins).alias("copy")
    )

    deduped_df = dedup.deduplicate_map_side(candidates_df).withColumnRenamed(
        "copy", "winner"
    )

    assert_same_rows(
        dedup.unpack_deduplicated_events(deduped_df),
        deduplicate(events_df, latest_wins),
    )


def test_metrics_shuffle_flat_columns_and_prune_user_id(
    short_of_cores, small_archive, monkeypatch
):
    monkeypatch.setattr(dedup, "SORTABLE_BYTES", 4096)
    plan = get_query_plan(dedup_minute_metrics(short_of_cores, small_archive))

    (shuffle_input,) = re.findall(
        r"Exchange\n(Input .*)\nArguments: hashpartitioning\(event_id", plan
    )
    assert not re.search(r"\b(copy|no_\w+)#", shuffle_input)
    assert ["user_id" in schema for schema in re.findall(r"ReadSchema: .*", plan)] == [
        False,
        False,
    ]


@pytest.mark.parametrize("sortable_bytes", [1024, dedup.SORTABLE_BYTES])
def test_metrics_deduplicate_ties_and_edge_cases_consistently(
    short_of_cores, tmp_path, monkeypatch, sortable_bytes
):
    monkeypatch.setattr(dedup, "SORTABLE_BYTES", sortable_bytes)
    rows = [
        *[
            event(0, event_id="users", user_id=user)
            for user in ("Zoe", "Ann", "Ann", "", None)
        ],
        event(1, event_id="measures", latency_ms=None, user_id="Ann"),
        event(1, event_id="measures", latency_ms=7, status_code=None, user_id="Bo"),
        event(1, event_id="measures", latency_ms=7, status_code=500, user_id=None),
        event(2.5, event_id="seconds", latency_ms=1, extracted_ts=at(9)),
        event(2.25, event_id="seconds", latency_ms=2, extracted_ts=at(9)),
        event(3, event_id="spelling", extracted_ts=at(9)),
        event(
            event_id="spelling",
            timestamp="2024-02-28 13:04:00+01:00",
            extracted_ts=at(9),
        ),
        *[event(5, event_id=blank_id) for blank_id in (None, "", " ")],
        event(event_id="users", timestamp=None, extracted_ts=at(-9)),
    ]
    assert_same_rows(
        dedup_minute_metrics(
            short_of_cores, write_archive(tmp_path, {"raw_events": rows})
        ),
        [
            (at(0), "api", 1, 100.0, 1, 0.0, 4),
            (at(1), "api", 1, 7.0, 1, 1.0, 2),
            (at(2), "api", 1, 2.0, 1, 0.0, 1),
            (at(3), "api", 0, None, 0, None, 1),
            (at(4), "api", 1, 100.0, 1, 0.0, 0),
        ],
    )


@pytest.mark.parametrize("sorts, partitions", [(30, 120), (40, 150), (160, 160)])
def test_partition_count_depends_on_input_size_not_shuffle_size(
    short_of_cores, monkeypatch, sorts, partitions
):
    short_of_cores.conf.set("spark.sql.shuffle.partitions", "150")
    monkeypatch.setattr(dedup, "input_bytes", lambda df: sorts * dedup.SORTABLE_BYTES)
    deduped_df = deduplicate(create_events_df(short_of_cores, [event()]))
    assert deduped_df.rdd.getNumPartitions() == partitions
