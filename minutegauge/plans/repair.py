"""A cleaned layer with a quarantine table from which rejected events can be recovered."""

from pyspark.sql import DataFrame, SparkSession

from minutegauge.operators import cleaning, repair
from minutegauge.schemas import INGESTED_EVENTS, REJECTED_EVENTS
from minutegauge.session import configure
from minutegauge.sources.batch_tables import BatchTable
from minutegauge.sources.workspace import materialized


class RepairableEvents:
    """Cleaned and quarantined events under `root`, which together account for every raw row.

    Each load or repair writes a batch of cleaned events and then updates the quarantine. The batch
    ID only advances after both writes, so a retry overwrites the failed attempt without duplicates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        configure(spark)
        self.cleaned_events = BatchTable(
            spark, f"{root}/cleaned_events", repair.RECOVERED_EVENTS
        )
        self._rejected = BatchTable(spark, f"{root}/quarantine/new", REJECTED_EVENTS)
        self._unrepaired = BatchTable(
            spark, f"{root}/quarantine/unrepaired", REJECTED_EVENTS
        )

    def load(self, raw: DataFrame) -> None:
        """Append the valid rows of `raw` to the cleaned events and quarantine the rest."""
        batch_id = self._next_batch()
        self.cleaned_events.write(
            cleaning.valid_events(raw).select(*INGESTED_EVENTS.names), batch_id
        )
        self._rejected.write(cleaning.rejected_events(raw), batch_id)

    def repair(self) -> DataFrame:
        """Move repairable rows from the quarantine to the cleaned events and return them."""
        batch_id = self._next_batch()
        with materialized(repair.attempt_repairs(self.quarantine())) as attempts:
            self.cleaned_events.write(repair.recovered(attempts), batch_id)
            self._unrepaired.write(repair.get_unrepaired_rows(attempts), batch_id)
        return self.cleaned_events.read([batch_id])

    def quarantine(self) -> DataFrame:
        """Return rows the last repair could not fix and rows rejected since, with their reasons."""
        last_repair_id = self._unrepaired.latest()
        unrepaired = self._unrepaired.read(
            [last_repair_id] if last_repair_id >= 0 else []
        )
        return unrepaired.unionByName(self._rejected.read_since(last_repair_id + 1))

    def _next_batch(self) -> int:
        return max(self._rejected.latest(), self._unrepaired.latest()) + 1
