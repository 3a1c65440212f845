"""Column expressions for numbers, missing values, periods and outlier fences."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    lit,
    pmod,
    try_divide,
    when,
)

INTEGER_PATTERN = "[+-]?[0-9]+"

# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Invalid input or overflow returns null."""
    text = as_column(text)
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def total(value: Column | str) -> Column:
    """Aggregate: return the sum of the finite values, or 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def naive_average(value: Column | str) -> Column:
    """Aggregate: divide the total by the row count, including rows with missing values."""
    return try_divide(total(value), count("*"))


def period_start(timestamp: Column | str, origin: date, period_days: int) -> Column:
    """Return the start of the fixed-length period containing ``timestamp``, aligned to ``origin``.

    Periods also extend before ``origin``. They use calendar days, so DST changes do not shift them.
    """
    day = as_column(timestamp).cast("date")
    days_into_period = pmod(
        datediff(day, lit(origin.isoformat()).cast("date")), period_days
    )
    return date_sub(day, days_into_period).cast("timestamp_ntz")


def fences(
    q1: Column | str, q3: Column | str, whis: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return the ``lower_fence`` and ``upper_fence`` columns, for use with ``withColumns``."""
    q1, q3 = as_column(q1), as_column(q3)
    margin = (q3 - q1) * float(whis)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def within_fences(value: Column | str) -> Column:
    """Return whether ``value`` is between ``lower_fence`` and ``upper_fence``, inclusive."""
    return as_column(value).between(col("lower_fence"), col("upper_fence"))
