"""Charging report datasets from the two charge-point extracts and the car stock cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.numbers import ratio_half_even
from stockflow.operators import metrics, timeseries
from stockflow.rules import CHARGER_CLASS_COLUMNS
from stockflow.sources import cube, workbooks
from stockflow.sources.tables import Landing
from stockflow.workspace import saved, stage


def outlets_monthly(rows: DataFrame) -> DataFrame:
    used = workbooks.charger_used_rows(rows)
    return used.groupBy("period", "charging_class").agg(F.sum("outlets").alias("outlets"))


def monthly_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("period").agg(F.sum("outlets").alias("outlets"))


def growth(monthly: DataFrame) -> DataFrame:
    by = ["charging_class"]
    l1 = timeseries.calendar_lag("outlets", "period", by, 1)
    l12 = timeseries.calendar_lag("outlets", "period", by, 12)
    return monthly.select("period", "charging_class", "outlets",
                          (F.col("outlets") - l1).alias("change_1m"), timeseries.growth_pct("outlets", l1)
                          .alias("growth_1m"),
                          (F.col("outlets") - l12).alias("change_12m"), timeseries.growth_pct("outlets", l12)
                          .alias("growth_12m"))


def share_year_ago(monthly: DataFrame) -> DataFrame:
    shares = metrics.with_share(monthly, "outlets", ["period"], "share", None)
    return shares.select("period", "charging_class", "share",
                         timeseries.calendar_lag("share", "period", ["charging_class"], 12).alias("share_12m_ago"))


def avg_monthly_gain(monthly: DataFrame) -> DataFrame:
    totals = monthly_totals(monthly)
    top = totals.select(F.year(F.max("period"))).scalar()
    rows = totals.filter(F.year("period") == top)
    agg = rows.agg(F.count(F.lit(1)).cast("int").alias("months"), F.max("outlets").alias("max_outlets"),
                   F.min("outlets").alias("min_outlets"))
    return agg.filter(F.col("months") > 0).select(
        top.alias("year"), "months", F.col("max_outlets").cast("bigint").alias("max_outlets"),
        F.col("min_outlets").cast("bigint").alias("min_outlets"),
        ((F.col("max_outlets") - F.col("min_outlets")) / F.col("months").cast("double")).alias("avg_gain"))


def class_pivot(monthly: DataFrame) -> DataFrame:
    """One column per charging class; pivot values are declared so Spark plans one aggregate."""
    names = [label for _, label in CHARGER_CLASS_COLUMNS]
    wide = monthly.groupBy("period").pivot("charging_class", names).agg(F.sum("outlets"))
    cols = [F.col(f"`{label}`").cast("bigint").alias(col) for col, label in CHARGER_CLASS_COLUMNS]
    wide = wide.select("period", *cols)
    present = [F.coalesce(F.col(c), F.lit(0)) for c, _ in CHARGER_CLASS_COLUMNS]
    total = present[0]
    for c in present[1:]:
        total = total + c
    return wide.withColumn("total", total.cast("bigint"))


def area_latest(rows: DataFrame) -> DataFrame:
    used = workbooks.charger_used_rows(rows)
    newest = used.select(F.max("period")).scalar()
    at_n = used.filter(F.col("period") == newest).withColumn("area", F.split("sheet", " ", 2).getItem(0))
    per = at_n.groupBy("area", "charging_class").agg(F.sum("outlets").alias("outlets"))
    return metrics.with_share(per, "outlets", ["area"], "share", None)


def electric_cars(cells: DataFrame, labels: DataFrame) -> DataFrame:
    cur = cube.current_cells(cells, labels, cube.slice_where("BST10", "000", "4110", "1000"))
    el = labels.filter((F.col("dimension") == "fuel") & (F.col("label") == "El")).select(
        F.col("code").alias("__c")).distinct()
    return cur.join(el, cur["fuel"] == el["__c"], "left_semi").groupBy("period").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0))).alias("electric_cars"))


def cars_per_outlet(cars: DataFrame, monthly: DataFrame) -> DataFrame:
    joined = cars.join(monthly_totals(monthly), "period")
    return joined.select("period", F.col("electric_cars").cast("bigint").alias("electric_cars"),
                         F.col("outlets").cast("bigint").alias("outlets"),
                         ratio_half_even("electric_cars", "outlets", scale=1, digits=2).alias("cars_per_outlet"))


# ---- queries over a data folder -------------------------------------------------------------

def _monthly(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    monthly = outlets_monthly(Landing(spark, base_dir).sheet_rows)
    return stage(monthly) if staged else monthly


def charger_outlets_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spliced charge-point extracts as outlets per month and charging class from 2020, written as a table.

    Outlet cells that are no number count 0 there and go to a quarantine table.
    """
    saved(charger_bad_values(spark, base_dir), "charger_quarantine")
    return saved(_monthly(spark, base_dir, staged=False), "charger_outlets_monthly")


def charger_bad_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlet cells of the charge-point extracts that are present but not a number."""
    return workbooks.charger_bad_values(Landing(spark, base_dir).sheet_rows)


def charger_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and yearly change and growth of outlets per charging class."""
    return growth(_monthly(spark, base_dir))


def charger_share_year_ago(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each charging class's share of outlets per month beside its share twelve months earlier."""
    return share_year_ago(_monthly(spark, base_dir))


def charger_avg_monthly_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average monthly gain in total outlets over the newest year."""
    return avg_monthly_gain(_monthly(spark, base_dir))


def charger_class_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly outlets with one column per charging class, for the download."""
    return class_pivot(_monthly(spark, base_dir))


def charger_area_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlets per area and charging class at the newest month."""
    return area_latest(Landing(spark, base_dir).sheet_rows)


def cars_per_charge_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Electric cars in the national stock per charge-point outlet, month by month."""
    land = Landing(spark, base_dir)
    return cars_per_outlet(electric_cars(land.cube_cells, land.cube_labels), outlets_monthly(land.sheet_rows))
