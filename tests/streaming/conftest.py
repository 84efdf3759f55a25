from collections.abc import Callable

import pytest

from minutegauge.streaming.job import StreamJob, watch_raw_events
from tests.building import create_raw_df


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def feed(spark, inbox) -> Callable[..., None]:
    """Return a helper that appends any given raw events and runs a job on all available input."""

    def append_and_run(job: StreamJob, *rows: dict) -> None:
        if rows:
            create_raw_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        job.start(watch_raw_events(spark, inbox)).awaitTermination()

    return append_and_run
