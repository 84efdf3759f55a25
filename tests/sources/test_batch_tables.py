from pathlib import Path
from random import Random
from unittest import mock

import pytest

from minutegauge.functions.times import DAY
from minutegauge.schemas import TIMESTAMP, LONG, STRING, columns
from minutegauge.sources import files
from minutegauge.sources.batch_tables import BatchTable, KeyedTable
from tests.building import at, get_data_file_mtimes, stopping_before, table
from tests.comparing import assert_same_rows, collect_rows

COLUMN_TYPES = {"key": STRING, "n": LONG}
DATED_COLUMN_TYPES = {"time": TIMESTAMP, "n": LONG}


@pytest.fixture
def batches(spark, root) -> BatchTable:
    return BatchTable(spark, root, columns(**COLUMN_TYPES))


@pytest.fixture
def keyed(spark, root) -> KeyedTable:
    return KeyedTable(spark, root, columns(**COLUMN_TYPES), ["key"], compact_after=3)


def test_appending_committed_batch_is_noop(spark, batches):
    batches.append(table(spark, [("a", 1)], **COLUMN_TYPES), 7)
    assert collect_rows(
        batches.append(table(spark, [("b", 2)], **COLUMN_TYPES), 7)
    ) == [("a", 1)]


def test_uncommitted_batch_is_invisible_until_rewritten(spark, batches):
    for batch_id in (9, 10):
        batches.append(table(spark, [("first", batch_id)], **COLUMN_TYPES), batch_id)
    Path(batches.path, "batch=10", "_SUCCESS").unlink()
    assert (batches.latest(), collect_rows(batches.read())) == (9, [("first", 9)])

    batches.append(table(spark, [("second", 10)], **COLUMN_TYPES), 10)
    assert batches.latest() == 10
    assert_same_rows(batches.read(), [("first", 9), ("second", 10)])


def test_upserts_and_deletes_match_dict_semantics_across_compactions(spark, keyed):
    rng, expected, history = Random(2), {}, []
    for batch_id in range(8):
        history.append(dict(expected))
        change_types = rng.choices(["updated", "deleted"], [3, 1], k=3)
        changes = [
            (key, batch_id, change_type)
            for key, change_type in zip(rng.sample("abcdef", 3), change_types)
        ]
        keyed.upsert(
            table(spark, changes, **COLUMN_TYPES, change_type=STRING),
            keyed.next_batch(),
        )
        for key, value, change_type in changes:
            expected[key] = value
            if change_type == "deleted":
                del expected[key]
        assert_same_rows(keyed.read(), expected.items())

    assert_same_rows(keyed.read(before=5), history[5].items())
    assert (
        len({Path(file).parent for file in keyed.read().inputFiles()})
        <= 1 + keyed.compact_after
    )


def test_upsert_preserves_existing_files_and_retry_overwrites_batch(spark, keyed):
    keyed.replace(table(spark, [("a", 1), ("b", 1)], **COLUMN_TYPES), 0)
    snapshot_mtimes = get_data_file_mtimes(keyed.path)

    keyed.upsert(table(spark, [("a", 2), ("c", 2)], **COLUMN_TYPES), 1)
    keyed.upsert(table(spark, [("a", 3)], **COLUMN_TYPES), 1)

    assert_same_rows(keyed.read_after(1), [("a", 3, "upserted"), ("b", 1, None)])
    assert snapshot_mtimes.items() <= get_data_file_mtimes(keyed.path).items()


@pytest.mark.parametrize("batch", [0, 3])
def test_upsert_rejects_out_of_sequence_batch(spark, keyed, batch):
    df = table(spark, [("a", 1)], **COLUMN_TYPES)
    keyed.upsert(df, 0)
    keyed.upsert(df, 1)
    with pytest.raises(ValueError, match=f"is 2, not {batch}"):
        keyed.upsert(df, batch)


def test_read_checks_commit_marker_of_latest_batch_only(spark, batches):
    for batch_id in range(5):
        batches.write(table(spark, [("a", batch_id)], **COLUMN_TYPES), batch_id)
    with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
        assert batches.read().count() == 5
    assert exists_spy.call_count == 1


def test_single_date_batch_reads_and_compacts_only_its_partition(spark, root):
    partitioned_table = KeyedTable(
        spark, root, columns(**DATED_COLUMN_TYPES), ["time"], "time", compact_after=2
    )
    partitioned_table.replace(
        table(
            spark, [(at(0), 0), (at(DAY), 0), (at(DAY + 1), 0)], **DATED_COLUMN_TYPES
        ),
        0,
    )
    other_partition_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(root).items()
        if "02-28" in str(file)
    }

    for batch_id in range(1, 8):
        changes_df = table(spark, [(at(DAY), batch_id)], **DATED_COLUMN_TYPES)
        input_files = partitioned_table.read_dates_of(changes_df).inputFiles()
        assert input_files and all("day=2024-02-29" in file for file in input_files)
        partitioned_table.upsert(changes_df, batch_id)

    assert_same_rows(
        partitioned_table.read(), [(at(0), 0), (at(DAY), 7), (at(DAY + 1), 0)]
    )
    assert other_partition_mtimes.items() <= get_data_file_mtimes(root).items()
    assert {
        str(file.parent.relative_to(root)) for file in get_data_file_mtimes(root)
    } == {
        "snapshots/batch=0/day=2024-02-28",
        *(f"snapshots/batch={batch_id}/day=2024-02-29" for batch_id in (4, 6)),
        *(f"changes/batch={batch_id}/day=2024-02-29" for batch_id in (5, 6, 7)),
    }


def test_emptied_partition_stays_empty_after_compaction_retry(spark, root):
    partitioned_table = KeyedTable(
        spark, root, columns(**DATED_COLUMN_TYPES), ["time"], "time", compact_after=1
    )
    partitioned_table.replace(table(spark, [(at(0), 0)], **DATED_COLUMN_TYPES), 0)
    partitioned_table.upsert(
        table(spark, [(at(0), 0, "deleted")], **DATED_COLUMN_TYPES, change_type=STRING),
        1,
    )
    next_day_df = table(spark, [(at(DAY), 2)], **DATED_COLUMN_TYPES)
    with stopping_before("homes"):
        partitioned_table.upsert(next_day_df, 2)
    partitioned_table.upsert(next_day_df, 2)
    assert collect_rows(partitioned_table.read()) == [(at(DAY), 2)]
