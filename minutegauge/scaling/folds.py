"""Ordered folds for recurrences that need the previous result, which windows cannot express."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutegauge.shipping import ship_library

_ROWS_PER_BATCH = 10_000

Fold = Callable[[Iterator[tuple]], Iterable[tuple]]


def fold_sorted_groups(
    df: DataFrame, order_by: Column, fold_fn: Fold, schema: StructType
) -> DataFrame:
    """Apply `fold_fn` to each key's sorted rows; the key is the first input and output column.

    `fold_fn` takes and yields tuples of the other columns. Spark partitions and sorts, spilling as
    needed, and rows are streamed in Arrow batches, so a group does not have to fit in memory.
    Aggregate events to a time series or histogram first: one task processes all rows of a key.
    """
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        results = (
            (key, *result)
            for key, group in groupby(records, itemgetter(0))
            for result in fold_fn(record[1:] for record in group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    ship_library()
    key_col = df.columns[0]
    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, order_by)
    return sorted_df.mapInArrow(fold_partition, schema)
