import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from minutegauge.functions import numbers
from minutegauge.schemas import DOUBLE, LONG
from minutegauge.session import overridden
from tests.building import table
from tests.comparing import evaluate_column_function, collect_rows

INVALID_DECIMALS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "85ms",
    "1,250",
    "5d",
    "5f",
    "0x1p3",
    "1e",
    "--1",
    None,
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_bounded_int_truncates_toward_zero_and_rejects_int32_overflow(
    spark, ansi
):
    expected = {
        "0": 0,
        "12.7": 12,
        "-0.5": 0,
        " +8\t": 8,
        "1.2e3": 1200,
        "2147483647.9": 2**31 - 1,
        "2147483647.9999999": 2**31 - 1,
        "299.99999999999999999": 299,
        "-0.99999999999999999999": 0,
        "0.000000000000000000029999999999999999999e22": 299,
        "2999999999999999999999.9e-19": 299,
        "000000000000000000000300": 300,
        **dict.fromkeys(["-1", "2147483648", "1e999", *INVALID_DECIMALS]),
    }
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_column_function(
                spark, lambda text: numbers.parse_bounded_int(text, 0), expected
            )
            == expected
        )


def test_parse_bounded_int_checks_minimum_after_truncation(spark):
    expected = {"99.9": None, "100": 100, "100.9": 100, "7000": 7000}
    assert (
        evaluate_column_function(
            spark, lambda text: numbers.parse_bounded_int(text, 100), expected
        )
        == expected
    )


def test_decimal_number_accepts_only_decimal_notation(spark):
    expected = {".5": 0.5, "5.": 5.0, "-2E-1 ": -0.2, **dict.fromkeys(INVALID_DECIMALS)}
    assert evaluate_column_function(spark, numbers.decimal_number, expected) == expected


def test_whole_number_accepts_only_int64_literals(spark):
    expected = {
        " -3 ": -3,
        "+4": 4,
        "2.0": None,
        "1e2": None,
        str(2**63): None,
        "": None,
    }
    assert evaluate_column_function(spark, numbers.whole_number, expected) == expected


def test_round_hundredths_uses_exact_binary_value(spark):
    rng = Random(1)
    near_ties = [n / 1000 for n in range(-20_005, 20_005, 10)]
    percentages = [
        errors / count * 100 for count in range(1, 200) for errors in range(count)
    ]
    mixed_magnitudes = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 20) for _ in range(20_000)
    ]
    values = [
        *near_ties,
        *percentages,
        *mixed_magnitudes,
        5e-324,
        1e308,
        math.inf,
        -math.inf,
    ]

    rounded = evaluate_column_function(spark, numbers.round_hundredths, values, DOUBLE)

    assert rounded == {value: round(value, 2) for value in values}
    assert [rounded[value] for value in (0.125, 2.675, 0.025)] == [0.12, 2.67, 0.03]


def test_sortable_ratio_orders_fractions_beyond_double_precision(spark):
    base = 10**10
    pairs = [(base + 1, base + 2), (base - 1, base), (base, base + 1)]
    assert len({numerator / denominator for numerator, denominator in pairs}) == 1

    sort_key = numbers.sortable_ratio(col("above"), col("below"))
    sorted_df = table(spark, pairs, above=LONG, below=LONG).orderBy(sort_key)

    assert collect_rows(sorted_df) == sorted(pairs, key=lambda pair: Fraction(*pair))
