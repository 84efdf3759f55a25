from random import Random

import pytest
from pyspark.sql.functions import col

from minutegauge.functions.numbers import floor_to_multiple
from minutegauge.scaling.quantiles import (
    compute_binned_percentiles,
    build_histogram,
    compute_percentiles,
)
from minutegauge.schemas import LONG
from tests.brute_force import nearest_rank_percentile
from tests.building import table
from tests.comparing import assert_same_rows

PERCENTILES = {"least": 1, "median": 50, "tail": 95, "most": 100}
GROUPS = {
    size: Random(size).choices(range(-60, 60), k=size)
    for size in (1, 2, 20, 21, 100, 777)
}
EXPECTED = [
    (
        key,
        len(values),
        *[nearest_rank_percentile(values, percent) for percent in PERCENTILES.values()],
    )
    for key, values in GROUPS.items()
]


@pytest.fixture
def rows(spark):
    return table(
        spark, [(key, n) for key in GROUPS for n in GROUPS[key]], key=LONG, n=LONG
    )


def test_histogram_percentiles_match_nearest_rank(rows):
    assert_same_rows(
        compute_percentiles(
            build_histogram(rows, ["key"], "n"), ["key"], "n", PERCENTILES
        ),
        EXPECTED,
    )


@pytest.mark.parametrize("width", [7, 1000])
def test_binned_percentiles_match_nearest_rank(rows, width):
    binned_df = rows.withColumn("band", floor_to_multiple(col("n"), width))
    histogram_df = build_histogram(binned_df, ["key"], "band")
    assert_same_rows(
        compute_binned_percentiles(binned_df, histogram_df, ["key"], "n", PERCENTILES),
        EXPECTED,
    )
