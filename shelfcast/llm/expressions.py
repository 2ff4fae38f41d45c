"""Helpers for operators implemented purely as column expressions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside loops."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array (a running total by default). `combine` must be associative.

    Takes log n passes over the array, whereas appending to an accumulator would copy it n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")),
            values,
            scan_step,
        )

    return bind_once(values, scan)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
