"""Per-file ingestion statistics, for tracing dropped and malformed rows to their collector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from minutegauge.functions.times import floor_time
from minutegauge.operators.cleaning import drop_counts, tag_events
from minutegauge.operators.records import parse_string_records
from minutegauge.schemas import MALFORMED_COLUMN


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report drop counts by reason and the time range of valid events for each non-empty file.

    As in the drop report, a malformed line also counts as `missing_event_id`.
    """
    valid_minute = when(col("drop_reason").isNull(), floor_time("event_time"))
    return (
        tag_events(parse_string_records(lines))
        .groupBy("file_name")
        .agg(
            F.max("landed_at").alias("landed_at"),
            count("*").alias("raw_rows"),
            count(MALFORMED_COLUMN).alias("malformed_rows"),
            *drop_counts(),
            (count("drop_reason") / count("*")).alias("drop_rate"),
            F.min(valid_minute).alias("first_minute"),
            F.max(valid_minute).alias("last_minute"),
        )
    )
