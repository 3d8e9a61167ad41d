"""Numeric helpers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above every number, so an unchecked NaN would exceed any threshold. The check is written as a
    range predicate so that it is pushed down to the Parquet scan.
    """
    column = col(value) if isinstance(value, str) else value
    return column.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def steady_mean(value: Column | str) -> Column:
    """Aggregate like `avg`, but without floating-point error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy `condition`."""
    return count_if(condition) / count("*")
