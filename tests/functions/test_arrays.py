from itertools import accumulate
from operator import add

from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from minutegauge.functions.arrays import scan
from minutegauge.schemas import INT
from tests.building import table
from tests.comparing import collect_rows


def test_scan_computes_prefix_sums_across_blocks(spark):
    arrays = [list(range(size)) for size in (*range(45), 1000)]
    result_df = table(spark, zip(arrays), values=ArrayType(INT)).select(
        scan(col("values"), add)
    )
    assert collect_rows(result_df) == [
        (list(accumulate(values, initial=0)),) for values in arrays
    ]
