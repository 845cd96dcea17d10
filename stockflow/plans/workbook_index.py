"""Workbook discovery: manifest, newest files per year and normalised headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources import workbooks
from stockflow.sources.tables import Landing


MONTHLY_KINDS = ["truck_stock", "truck_new", "bus_stock", "used_import"]


def delivery_gaps(manifest: DataFrame) -> DataFrame:
    """Months of a series that an area with such workbooks did not deliver.

    A series is a kind and weight class; all of its areas are expected in every
    month from its first to its last.  Works on one row per workbook.
    """
    series = ["kind", "series_class"]
    files = manifest.filter(F.col("kind").isin(MONTHLY_KINDS) & F.col("date_to").isNotNull()).select(
        "kind", F.coalesce("weight_class", F.lit("")).alias("series_class"), "weight_class", "area",
        F.trunc("date_to", "month").alias("month")).distinct()
    span = files.groupBy(*series, "weight_class").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    areas = files.select("kind", "area").distinct()
    expected = areas.groupBy("kind").agg(F.count("*").alias("areas_expected"))
    delivered = files.groupBy(*series, "area").agg(F.collect_set("month").alias("months"))
    per_month = files.groupBy(*series, "month").agg(F.count("*").alias("areas_delivered"))
    months = F.sequence("first", "last", F.expr("interval 1 month"))
    missing = F.array_except(months, F.coalesce("months", F.array().cast("array<date>")))
    gaps = span.join(areas, "kind").join(delivered, [*series, "area"], "left").select(
        *series, "weight_class", "area", F.explode(missing).alias("month"))
    return gaps.join(per_month, [*series, "month"], "left").join(expected, "kind").select(
        "kind", "weight_class", "area", "month", F.coalesce("areas_delivered", F.lit(0)).alias("areas_delivered"), "areas_expected")


def workbook_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed workbook classified by kind, area, weight class and file-name dates."""
    return workbooks.manifest(Landing(spark, base_dir).sheet_rows)


def latest_files_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, bus workbook kind and year, the workbooks with the newest date."""
    return workbooks.latest_files_per_year(workbooks.manifest(Landing(spark, base_dir).sheet_rows))


def normalized_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header cells of the vehicle workbooks as normalised column names."""
    return workbooks.normalized_headers(Landing(spark, base_dir).sheet_rows)


def workbook_delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly vehicle workbooks that an area failed to deliver."""
    return delivery_gaps(workbooks.manifest(Landing(spark, base_dir).sheet_rows))
