import pytest

from minutegauge import configure, valid_events
from minutegauge.catalog import named_queries
from minutegauge.session import overridden
from tests.building import event, create_raw_df
from tests.comparing import assert_same_rows, run_statement

NON_UTC_CONF = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


def test_cleaning_rejects_non_utc_session(spark):
    raw_df = create_raw_df(spark, [event()])
    with overridden(spark, NON_UTC_CONF), pytest.raises(ValueError, match="configure"):
        valid_events(raw_df)


@pytest.mark.parametrize(
    "name", ["error_budget_burn", "query_metrics", "refresh_then_lookup"]
)
def test_named_queries_configure_provided_session(spark, small_archive, name):
    with overridden(spark, {**NON_UTC_CONF, "spark.sql.ansi.enabled": "false"}):
        result_df = named_queries()[name](spark, small_archive)
        assert_same_rows(result_df, run_statement(name, small_archive))


def test_configure_preserves_existing_tuning_settings(spark):
    with overridden(spark, {"spark.sql.files.openCostInBytes": "16MB"}):
        assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "16MB"
