"""Generic operators on small hand-made series, including gaps, ties and empty groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockflow.operators import metrics, timeseries

D = dt.date


def test_year_plus_latest_shares_and_marker(spark):
    rows = [(D(2023, 12, 1), "El", 30), (D(2023, 12, 1), "Diesel", 70), (D(2024, 1, 1), "El", 19),
            (D(2024, 1, 1), "Diesel", 45), (D(2024, 2, 1), "El", 1), (D(2024, 2, 1), "Diesel", 15)]
    df = spark.createDataFrame(rows, "period date, fuel string, v long")
    out = {(r.kind, r.label, r.fuel): r.share for r in metrics.year_plus_latest(df, "period", "fuel", "v").collect()}
    assert out == {
        ("year", "2023", "El"): 30.0, ("year", "2023", "Diesel"): 70.0,
        ("year", "2024*", "El"): 25.0, ("year", "2024*", "Diesel"): 75.0,
        ("latest", "februar 2024", "El"): 6.2, ("latest", "februar 2024", "Diesel"): 93.8,
    }


def test_year_plus_latest_december_has_no_marker(spark):
    df = spark.createDataFrame([(D(2024, 12, 1), "El", 3), (D(2024, 11, 1), "El", 1)], "period date, fuel string, v long")
    labels = sorted(r.label for r in metrics.year_plus_latest(df, "period", "fuel", "v").collect())
    assert labels == ["2024", "december 2024"]


def test_calendar_lag_does_not_bridge_gaps(spark):
    rows = [(D(2023, 11, 1), 100), (D(2023, 12, 1), 110), (D(2024, 1, 1), 125), (D(2024, 3, 1), 160)]
    df = spark.createDataFrame(rows, "period date, v long").withColumn("g", F.lit("x"))
    out = df.select("period", (F.col("v") - timeseries.calendar_lag("v", "period", ["g"], 1)).alias("d"))
    assert [r.d for r in out.orderBy("period").collect()] == [None, 10, 15, None]


def test_ytd_change_and_period_end(spark):
    rows = [(D(2023, 11, 1), 100), (D(2023, 12, 1), 110), (D(2024, 1, 1), 125), (D(2024, 3, 1), 160)]
    df = spark.createDataFrame(rows, "period date, v long").withColumn("g", F.lit("x"))
    ytd = metrics.ytd_change(df, "period", "g", "v").collect()
    assert [(r.year, r.level, r.change) for r in ytd] == [(2024, 160, 50)]
    ends = metrics.period_end_levels(df, "period", "g", "v").orderBy("snapshot").collect()
    assert [(r.label, r.stock) for r in ends] == [("2023", 110), ("marts 2024", 160)]


def test_histogram_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (5.0,), (10.0,)], "x double")
    out = metrics.equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 0, 1, 0, 1]
    assert out[0].lower == 0.0 and out[-1].upper == 10.0


def test_histogram_constant_and_empty(spark):
    const = metrics.equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 30).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in const] == [(1, 3.0, 3.0, 2)]
    assert metrics.equal_width_histogram(spark.createDataFrame([], "x double"), "x", 30).count() == 0


def test_extreme_rows_ties_go_to_earliest(spark):
    rows = [("a", D(2024, 1, 1), 5), ("a", D(2024, 2, 1), 9), ("a", D(2024, 3, 1), 9), ("a", D(2024, 4, 1), None)]
    df = spark.createDataFrame(rows, "g string, period date, v long")
    hi = timeseries.extreme_rows(df, "v", "period", ["g"], "max").collect()
    lo = timeseries.extreme_rows(df, "v", "period", ["g"], "min").collect()
    assert (hi[0].period, lo[0].period) == (D(2024, 2, 1), D(2024, 1, 1))


def test_with_share_sums_to_hundred_unrounded(spark):
    df = spark.createDataFrame([("k", 1), ("k", 1), ("k", 1)], "g string, v long")
    total = sum(r.share for r in metrics.with_share(df, "v", ["g"], "share", None).collect())
    assert abs(total - 100.0) < 1e-9
