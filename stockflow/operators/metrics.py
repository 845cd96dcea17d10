"""Aggregations of the reports: shares, yearly-plus-latest blocks, period ends, YTD changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import month_label, period_end_label
from stockflow.functions.numbers import share_pct


def with_share(df: DataFrame, value: str, by: Sequence[str], out: str = "share", digits: int | None = 1) -> DataFrame:
    """Adds ``out`` = 100 x value / sum(value) within ``by`` (half-even when rounded; NULL for a zero whole)."""
    whole = F.sum(value).over(Window.partitionBy(*by)) if by else F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, share_pct(F.col(value), whole, digits))


def year_plus_latest(
    df: DataFrame,
    period: str,
    category: str,
    value: str,
    by: Sequence[str] = (),
    out: str = "registrations",
    marker: bool = True,
    latest_label: Callable[[Column], Column] = month_label,
    year_end: Callable[[Column], Column] = lambda d: F.month(d) == 12,
    min_year: int | None = None,
    drop_zero: bool = False,
    digits: int | None = 1,
) -> DataFrame:
    """Yearly totals per category plus a block for the newest period, with shares.

    ``df`` holds flows at period grain.  N, the newest period over all rows,
    anchors the 'latest' block and the '*' marker of N's year (left off when N
    closes its year).  Shares are taken within ``by``, kind and year.
    """
    newest = df.select(F.max(period)).scalar()
    y = F.year(period)
    # One pass: each row feeds its year block and, at N, the latest block as well.
    blocks = F.array(
        F.struct(F.lit("year").alias("kind"), y.alias("year")),
        F.when(F.col(period) == newest, F.struct(F.lit("latest").alias("kind"), F.year(newest).alias("year"))),
    )
    tagged = df.select(*by, category, value, F.explode(blocks).alias("__b")).filter(F.col("__b").isNotNull())
    summed = tagged.groupBy(*by, F.col("__b.kind").alias("kind"), F.col("__b.year").alias("year"), category).agg(
        F.sum(value).alias(out))
    if min_year is not None:
        summed = summed.filter((F.col("kind") == "latest") | (F.col("year") >= min_year))
    star = F.when(F.lit(marker) & (F.col("year") == F.year(newest)) & ~year_end(newest), F.lit("*")).otherwise(
        F.lit(""))
    label = F.when(F.col("kind") == "latest", latest_label(newest)).otherwise(
        F.concat(F.col("year").cast("string"), star))
    both = summed.select(*by, "kind", "year", label.alias("label"), category, out)
    if drop_zero:
        both = both.filter(F.col(out) != 0)
    return with_share(both, out, [*by, "kind", "year"], "share", digits)


def period_end_snapshot(df: DataFrame, period: str, by: Sequence[str] = (), year_col: str = "year") -> DataFrame:
    """Keeps the rows at the latest period of each calendar year within ``by``."""
    w = Window.partitionBy(*by, F.year(period))
    return (
        df.withColumn("__snap", F.max(period).over(w))
        .filter(F.col(period) == F.col("__snap"))
        .drop("__snap")
        .withColumn(year_col, F.year(period))
    )


def period_end_levels(df: DataFrame, period: str, category: str, value: str, by: Sequence[str] = (),
                      out: str = "stock", digits: int | None = 1) -> DataFrame:
    """Level and share of each category at every year's last period, with the report label."""
    snap = period_end_snapshot(df, period, by)
    snap = snap.select(*by, "year", F.col(period).alias("snapshot"), period_end_label(period).alias("label"),
                       category, F.col(value).alias(out))
    return with_share(snap, out, [*by, "snapshot"], "share", digits)


def ytd_change(df: DataFrame, period: str, category: str, value: str, min_year: int | None = None) -> DataFrame:
    """Level in the newest data month of each year minus the previous December's level.

    m is the calendar month of the newest period.  One row per category and year
    y having both the level at month m of y and at December of y-1.
    """
    m = F.month(df.select(F.max(period)).scalar())
    cur = df.filter(F.month(period) == m).select(
        category, F.year(period).alias("year"), F.col(value).alias("level"))
    dec = df.filter(F.month(period) == 12).select(
        F.col(category).alias("__c"), (F.year(period) + 1).alias("__y"), F.col(value).alias("__dec"))
    out = cur.join(dec, (cur[category] == dec["__c"]) & (cur["year"] == dec["__y"]))
    if min_year is not None:
        out = out.filter(F.col("year") >= min_year)
    return out.select(category, "year", "level", (F.col("level") - F.col("__dec")).alias("change"))


def equal_width_histogram(df: DataFrame, x: str, bins: int) -> DataFrame:
    """Right-closed equal-width bins from min to max; the minimum falls in bin 1; empty bins kept.

    Bounds come from one global aggregate (a single row), so nothing but that
    row is shared; counting is a partial-then-final hash aggregate per bin.
    """
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))
    raw = F.ceil((F.col(x) - lo) / w)

    def lower_of(b):
        return lo + (b - 1) * w

    def upper_of(b):
        return lo + b * w

    b0 = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    # Nudge values that floating point put one bin off their right-closed edge.
    b1 = F.when((b0 > 1) & (F.col(x) <= lower_of(b0)), b0 - 1).when(
        (b0 < bins) & (F.col(x) > upper_of(b0)), b0 + 1).otherwise(b0)
    binned = df.filter(F.col(x).isNotNull()).select(
        F.when(hi == lo, F.lit(1)).otherwise(b1).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = stats.filter(F.col("n") > 0).select(
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
        .alias("bin"))
    out = spine.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        F.when(hi == lo, lo).otherwise(lower_of(F.col("bin"))).cast("double").alias("lower"),
        F.when(hi == lo, lo).otherwise(upper_of(F.col("bin"))).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out
