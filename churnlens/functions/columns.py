"""Small column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def as_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_since(as_of: dt.date | str, col: str | Column) -> Column:
    """Whole days from ``col`` to ``as_of`` (negative when col is later)."""
    return F.datediff(as_date(as_of), F.col(col) if isinstance(col, str) else col)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (0 on an empty group)."""
    return F.count(F.when(cond, F.lit(1)))


def flag(cond: Column) -> Column:
    """1 when cond is true, else 0 (null counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def dec_sum(col: Column) -> Column:
    """Exact decimal sum widened to decimal(20,2)."""
    return F.sum(col).cast("decimal(20,2)")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson r over rows where both are non-null; null for zero variance.

    ``corr`` raises on constant input under ANSI mode, so the ratio is built
    from its parts with a guarded division.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(den > 0, F.covar_samp(xs, ys) / den)


def minute_ceiling(ts: str | Column) -> Column:
    """The minute tick t with ts in (t - 1 min, t]."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(F.floor((micros + F.lit(59_999_999)) / F.lit(60_000_000))
                              .cast("bigint") * F.lit(60_000_000))
