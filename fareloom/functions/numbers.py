"""Numeric expressions that treat NaN as missing.

Spark orders NaN above every number and propagates it through sums, so a plain ``fare > 0`` filter would keep
trips with a missing fare.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, when


def known(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def positive(value: Column) -> Column:
    """Check that a value is positive and not NaN. Compares the raw column to allow Parquet predicate pushdown."""
    return (value > 0) & ~isnan(value)


def is_positive_below(value: Column, upper_bound: float | None) -> Column:
    """Check that a value is positive and, if ``upper_bound`` is given, strictly below it."""
    return (
        positive(value) if upper_bound is None else (value > 0) & (value < upper_bound)
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``min_value`` to 0 and ``max_value`` to 1. If they are equal, non-missing values become 0."""
    return (value - min_value) / when(
        max_value > min_value, max_value - min_value
    ).otherwise(1.0)
