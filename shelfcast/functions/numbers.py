"""Numeric scaling and aggregate expressions used in reports and metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    expm1,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from shelfcast.settings import UNIT_BOUNDS


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def clip(value: Column, bounds: tuple[float, float] = UNIT_BOUNDS) -> Column:
    """Clip the value to `bounds`. Unlike `least` and `greatest`, this preserves nulls."""
    low, high = bounds
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_log_scale(value: Column, bounds: tuple[float, float] = UNIT_BOUNDS) -> Column:
    """Clip the value and apply ln(1 + x). Models are trained on this scale."""
    return log1p(clip(value, bounds))


def from_log_scale(value: Column) -> Column:
    """Convert a log-scale value back to units."""
    return expm1(value)


def actual_units(target_col: str = "y") -> Column:
    """Convert the log-scale target to clipped units. Rounding removes the log transform's floating-point error."""
    return F.round(from_log_scale(col(target_col)), 10)


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column) -> Column:
    """Aggregate: return the mean weighted by the `weight` column."""
    return F.sum(value * col("weight")) / F.sum("weight")


def rmse(predicted: Column, actual: Column) -> Column:
    """Aggregate: return the root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))


def is_non_constant(value: Column) -> Column:
    """Aggregate: return whether the values differ. Unlike checking for positive variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def pearson_corr(left: Column, right: Column) -> Column:
    """Aggregate: return the correlation over non-null pairs, or null instead of an error if either side is constant."""
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
