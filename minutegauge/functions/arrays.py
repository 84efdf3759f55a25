"""Higher-order array helpers that Spark lacks: let bindings and prefix scans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return transform(array(value), body)[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of n integers under `combine`: n + 1 results, starting with 0.

    Appending to an array copies it, so the result is built in blocks of about sqrt(n) elements.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        return aggregate(block, array(initial), append_result)

    def append_result(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_in_blocks(items: Column) -> Column:
        step = sqrt(size(items)).cast("int") + 16

        def extend(acc: Column, offset: Column) -> Column:
            block_results = scan_block(
                F.slice(items, offset + 1, step), element_at(acc, -1)
            )
            return concat(acc, F.slice(block_results, 2, step))

        return aggregate(sequence(lit(0), size(items), step), array(lit(0)), extend)

    return bind(values, scan_in_blocks)
