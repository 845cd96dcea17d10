"""Calendar-aware series operators: lags, growth, latest rows and extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import month_index


def calendar_lag(value: str, period: str, by: Sequence[str], months: int) -> Column:
    """Value of the same series exactly ``months`` calendar months earlier, NULL across a gap.

    Uses a range frame on a month index, so a missing month is never bridged
    the way a positional lag would.  Expects one row per series and period.
    """
    w = Window.partitionBy(*by).orderBy(month_index(period)).rangeBetween(-months, -months)
    return F.max(F.col(value)).over(w)


def with_calendar_lags(df: DataFrame, value: str, period: str, by: Sequence[str], months: Sequence[int]) -> DataFrame:
    """Adds ``lag_<k>`` columns for each k in ``months``."""
    return df.withColumns({f"lag_{k}": calendar_lag(value, period, by, k) for k in months})


def growth_pct(value, earlier) -> Column:
    """(value / earlier - 1) x 100; NULL when earlier is NULL or 0."""
    value = F.col(value) if isinstance(value, str) else value
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.when(earlier != 0, (value / earlier.cast("double") - 1.0) * 100.0)


def trailing_mean_all_present(value: str, period: str, by: Sequence[str], n: int) -> tuple[Column, Column]:
    """Sum and count of non-null values over the trailing ``n`` calendar months (this one included)."""
    w = Window.partitionBy(*by).orderBy(month_index(period)).rangeBetween(-(n - 1), 0)
    return F.sum(value).over(w), F.count(value).over(w)


def latest_rows(df: DataFrame, order: str, by: Sequence[str]) -> DataFrame:
    """Rows whose ``order`` value is the greatest within ``by``; ties are all kept."""
    w = Window.partitionBy(*by)
    return df.withColumn("__max", F.max(order).over(w)).filter(F.col(order) == F.col("__max")).drop("__max")


def extreme_rows(df: DataFrame, value: str, period: str, by: Sequence[str], mode: str = "max") -> DataFrame:
    """The row with the highest (or lowest) value per group; ties go to the earliest period."""
    v = F.col(value).desc_nulls_last() if mode == "max" else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(v, F.col(period).asc())
    return df.filter(F.col(value).isNotNull()).withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def month_spine(start: Column, end: Column) -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive."""
    return F.sequence(start, end, F.expr("interval 1 month"))
