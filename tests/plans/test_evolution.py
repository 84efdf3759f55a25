from pathlib import Path

import pytest

from minutegauge import minute_metrics
from minutegauge.plans import evolution
from minutegauge.schemas import INT, STRING
from minutegauge.sources.batch_tables import BatchTable
from tests.building import at, get_data_file_mtimes, event, create_events_df, table
from tests.comparing import assert_same_rows


def test_append_with_new_columns_is_idempotent_and_preserves_existing_files(
    spark, root
):
    metrics_table = evolution.open_wide_metrics_table(spark, root)
    evolution.append_compatible(
        metrics_table, minute_metrics(create_events_df(spark, [event(0)]))
    )
    mtimes_before = get_data_file_mtimes(root)
    events_df = create_events_df(
        spark, [event(0, service="db"), event(1), event(1, latency_ms=300)]
    )

    evolution.append_wide_metrics(metrics_table, events_df)
    evolution.append_wide_metrics(metrics_table, events_df)

    assert_same_rows(
        metrics_table.read(),
        [
            (at(0), "api", 1, 100.0, 1, 0.0, None, None),
            (at(1), "api", 2, 200.0, 2, 0.0, 2, 300),
        ],
    )
    assert mtimes_before.items() <= get_data_file_mtimes(root).items()


@pytest.mark.parametrize("column", ["request_count", "undeclared"])
def test_append_rejects_type_change_or_undeclared_column(spark, root, column):
    incompatible_df = table(spark, [("x",)], **{column: STRING})
    with pytest.raises(ValueError, match=column):
        evolution.append_compatible(
            evolution.open_wide_metrics_table(spark, root), incompatible_df
        )


def test_versioned_load_retry_appends_only_uncommitted_batch(spark, root):
    events_df = table(spark, [(2, None), (3, "eu")], schema_version=INT, zone=STRING)
    events_table = BatchTable(spark, root, events_df.schema)
    evolution.append_by_version(events_table, events_df)
    Path(root, "batch=1", "_SUCCESS").unlink()

    evolution.append_by_version(events_table, events_df)
    assert_same_rows(events_table.read(), events_df)
    evolution.append_by_version(events_table, events_df, load=1)
    assert events_table.read().count() == 4
