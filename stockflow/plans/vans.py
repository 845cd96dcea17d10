"""Van report datasets from the stock (BST10) and van registration (NYR12) cubes, by usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import month_label
from stockflow.functions.numbers import share_pct
from stockflow.operators import metrics
from stockflow.plans import cars
from stockflow.rules import ALL_FUELS, OTHER_FUELS, fuel_class
from stockflow.sources import cube
from stockflow.sources.tables import Landing
from stockflow.workspace import stage


def with_usage_name(cur: DataFrame, labels: DataFrame) -> DataFrame:
    """Replaces the usage code by the first five characters of its label ('I alt', 'I hus', 'I erh')."""
    names = cube.labels_of(labels, "usage", "__usage_code", "__usage_label")
    return (cur.join(names, cur["usage"] == names["__usage_code"], "left")
            .withColumn("usage", F.substring("__usage_label", 1, 5))
            .drop("__usage_code", "__usage_label"))


def van_flows(cells: DataFrame, labels: DataFrame) -> DataFrame:
    cur = cube.current_cells(cells, labels, cube.slice_where("NYR12", "000"))
    return cube.fuel_group_totals(with_usage_name(cur, labels), labels, by=["usage"]).filter(
        F.col("fuel_group") != ALL_FUELS)


def van_stock(cells: DataFrame, labels: DataFrame) -> DataFrame:
    cur = cube.current_cells(cells, labels, cube.slice_where("BST10", "000", "4120"))
    return cube.fuel_group_totals(with_usage_name(cur, labels), labels, by=["usage"]).filter(
        F.col("fuel_group") != ALL_FUELS)


def national_stock(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """National van stock over all usages per month and fuel group, the total member included."""
    cur = cube.current_cells(cells, labels, cube.slice_where("BST10", "000", "4120", "1000"))
    return cube.fuel_group_totals(cur, labels).select("period", "fuel_group", "value")


def sales_by_usage(flows: DataFrame) -> DataFrame:
    return metrics.year_plus_latest(flows, "period", "fuel_group", "value", by=["usage"], marker=False,
                                    min_year=2020).select(
        "usage", "kind", "year", "label", "fuel_group", "registrations", "share")


def stock_levels(stock: DataFrame) -> DataFrame:
    """Stock per usage and fuel group at each year's last month, all fuels included."""
    return metrics.period_end_levels(stock.filter(F.year("period") >= 2019), "period", "fuel_group", "value", by=["usage"])


def stock_by_usage(stock: DataFrame) -> DataFrame:
    return stock_levels(stock).filter(F.col("fuel_group") != OTHER_FUELS).select(
        "usage", "year", "snapshot", "label", "fuel_group", "stock", "share")


def stock_ytd(cells: DataFrame, labels: DataFrame) -> DataFrame:
    cur = cube.current_cells(cells, labels, cube.slice_where("BST10", "000", "4120", "1000"))
    rows = cube.fuel_group_totals(cur, labels).withColumn("fuel_class", fuel_class("fuel_group")).filter(
        F.col("fuel_class").isNotNull()).groupBy("fuel_class", "period").agg(F.sum("value").alias("value"))
    return metrics.ytd_change(rows, "period", "fuel_class", "value", min_year=2020)


def el_share_peak(flows: DataFrame) -> DataFrame:
    per_month = flows.groupBy("usage", "period").agg(
        F.sum(F.when(F.col("fuel_group") == "El", F.col("value")).otherwise(F.lit(0))).alias("el"),
        F.sum("value").alias("total")).filter(F.col("total") != 0)
    per_month = per_month.withColumn("el_share", share_pct("el", "total", 1))
    best = F.max("el_share").over(Window.partitionBy("usage"))
    return per_month.withColumn("__best", best).filter(F.col("el_share") == F.col("__best")).select(
        "usage", "period", month_label("period").alias("label"), "el_share")


# ---- queries over a data folder -------------------------------------------------------------

def van_sales_by_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly and newest-month new vans per fuel group for all, household and business use."""
    land = Landing(spark, base_dir)
    return sales_by_usage(stage(van_flows(land.cube_cells, land.cube_labels)))


def van_stock_by_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Van stock per fuel group and usage at each year's last month, shares keeping other fuels in the whole."""
    land = Landing(spark, base_dir)
    return stock_by_usage(van_stock(land.cube_cells, land.cube_labels))


def van_stock_ytd_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in van stock per fuel class from the previous December to the newest data month, per year."""
    land = Landing(spark, base_dir)
    return stock_ytd(land.cube_cells, land.cube_labels)


def van_stock_seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net change of van stock per calendar month: this year, last year and the five-year average."""
    land = Landing(spark, base_dir)
    national = national_stock(land.cube_cells, land.cube_labels).withColumn("measure", F.lit(cars.STOCK))
    return cars.seasonal_profile(stage(national))


def van_el_share_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per van usage, the month or months with the highest electric share of new vans."""
    land = Landing(spark, base_dir)
    return el_share_peak(van_flows(land.cube_cells, land.cube_labels))
