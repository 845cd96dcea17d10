"""Bus report datasets from the stock workbooks and each area's newest registration workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.dates import period_end_label, quarter_label
from stockflow.operators import metrics
from stockflow.rules import BUS_NEW_EXCLUDED_USAGES, BUS_SHOWN_USAGES, BUS_SPECIAL_USAGE, bus_fuel_group
from stockflow.sources import workbooks
from stockflow.sources.tables import Landing
from stockflow.workspace import saved, stage


def not_special(df: DataFrame) -> DataFrame:
    return df.filter(F.coalesce(F.col("usage") != BUS_SPECIAL_USAGE, F.lit(True)))


def stock_yearly(stock: DataFrame) -> DataFrame:
    national = not_special(stock).groupBy("snapshot", "fuel_group").agg(F.sum("stock").alias("stock"))
    snap = metrics.period_end_snapshot(national, "snapshot")
    snap = snap.select("snapshot", period_end_label("snapshot").alias("label"), "fuel_group", "stock")
    return metrics.with_share(snap, "stock", ["snapshot"], "share", None)


def stock_by_usage(stock: DataFrame) -> DataFrame:
    rows = stock.filter(F.col("usage").isin(BUS_SHOWN_USAGES)).groupBy("usage", "snapshot", "fuel_group").agg(
        F.sum("stock").alias("stock"))
    snap = metrics.period_end_snapshot(rows, "snapshot", ["usage"])
    snap = snap.select("usage", "snapshot", period_end_label("snapshot").alias("label"), "fuel_group", "stock")
    return metrics.with_share(snap, "stock", ["usage", "snapshot"], "share", None)


def stock_by_area(stock: DataFrame) -> DataFrame:
    """Stock per area and fuel group at the last snapshot that the area has in each year."""
    rows = not_special(stock).groupBy("area", "snapshot", "fuel_group").agg(F.sum("stock").alias("stock"))
    snap = metrics.period_end_snapshot(rows, "snapshot", ["area"])
    snap = snap.select("area", "snapshot", period_end_label("snapshot").alias("label"), "fuel_group", "stock")
    return metrics.with_share(snap, "stock", ["area", "snapshot"], "share", None)


def sales_year_plus_latest(new: DataFrame) -> DataFrame:
    rows = not_special(new).withColumn("fuel_group", bus_fuel_group("fuel_raw")).groupBy(
        "quarter", "fuel_group").agg(F.sum("count").alias("count"))
    return metrics.year_plus_latest(rows, "quarter", "fuel_group", "count", latest_label=quarter_label,
                                    year_end=lambda d: F.quarter(d) == 4, drop_zero=True).select(
        "kind", "year", "label", "fuel_group", "registrations", "share")


def new_by_usage(new: DataFrame) -> DataFrame:
    rows = new.filter(~F.coalesce(F.col("usage").isin(BUS_NEW_EXCLUDED_USAGES), F.lit(False)))
    out = rows.withColumn("fuel_group", bus_fuel_group("fuel_raw")).groupBy("quarter", "usage", "fuel_group").agg(
        F.sum("count").alias("count"))
    return out.filter(F.col("count") > 0)


# ---- queries over a data folder -------------------------------------------------------------

def _stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.bus_stock(Landing(spark, base_dir).sheet_rows)


def _new(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    new = workbooks.bus_new(Landing(spark, base_dir).sheet_rows)
    return stage(new) if staged else new


def bus_stock_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bus stock workbooks as buses per area, snapshot, usage and fuel group, written as a table."""
    return saved(_stock(spark, base_dir), "bus_stock")


def bus_stock_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """National bus stock per fuel group at each year's last snapshot, special-purpose buses excluded."""
    return stock_yearly(_stock(spark, base_dir))


def bus_stock_by_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """National bus stock per fuel group for the three shown usages at each year's last snapshot."""
    return stock_by_usage(_stock(spark, base_dir))


def bus_stock_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus stock per area and fuel group at each year's last snapshot, special-purpose buses excluded."""
    return stock_by_area(_stock(spark, base_dir))


def bus_new_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's newest bus registration workbook as counts per complete quarter, usage and fuel."""
    return _new(spark, base_dir, staged=False)


def bus_sales_year_plus_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly new buses per fuel group plus the newest complete quarter, with shares."""
    return sales_year_plus_latest(_new(spark, base_dir))


def bus_new_by_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """New buses per quarter by usage and fuel group, without special, rescue and private use."""
    return new_by_usage(_new(spark, base_dir, staged=False))
