"""Split raw events into one load per ingestion date and detect duplicate or conflicting loads."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_date, xxhash64

from minutegauge.functions.times import DAY, add_minutes, timestamp_literal
from minutegauge.schemas import EVENTS
from minutegauge.session import scale_input_splits

_log = logging.getLogger(__name__)


class ConflictingLoadError(ValueError):
    """Raised when an already loaded date is resubmitted with different events."""


def for_each_load(
    raw_events: DataFrame, process_load: Callable[[DataFrame, date], object]
) -> None:
    """Call `process_load` with the rows of each ingestion date, oldest first.

    Only the distinct dates are collected, and each date's range filter is pushed down to the scan.
    """
    ingestion_ts = col("extracted_ts")
    dates = sorted(
        day for (day,) in raw_events.select(to_date(ingestion_ts)).distinct().collect()
    )
    with scale_input_splits(raw_events.sparkSession, len(dates)):
        for day in dates:
            day_start = timestamp_literal(day)
            process_load(
                raw_events.filter(
                    (ingestion_ts >= day_start)
                    & (ingestion_ts < add_minutes(day_start, DAY))
                ),
                day,
            )


def compute_fingerprint(events: DataFrame) -> str:
    """Return the count and checksum of cleaned events, ignoring row order and audit timestamps."""
    row_hash = xxhash64(*EVENTS.names, *map(isnull, EVENTS.names)).cast(
        "decimal(38, 0)"
    )
    return "{}:{}".format(*events.agg(count("*"), F.sum(row_hash)).first())


def is_new_load(
    events: DataFrame, batch_date: date, known_fingerprints: list[str], additional: bool
) -> bool:
    """Return whether to append `events`, given the `known_fingerprints` for their date.

    Duplicate loads are skipped. Different events for an already loaded date may overlap the
    stored ones, so they raise `ConflictingLoadError` unless `additional` is set.
    """
    if known_fingerprints and compute_fingerprint(events) in known_fingerprints:
        _log.info("this load of %s was appended before and is skipped", batch_date)
        return False
    if known_fingerprints and not additional:
        raise ConflictingLoadError(
            f"{batch_date} has a different load; is this one additional?"
        )
    return True
