"""Truck report datasets from the stock and registration workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import period_end_label
from stockflow.functions.text import display_label
from stockflow.rules import ALL_FUELS
from stockflow.operators import metrics
from stockflow.sources import workbooks
from stockflow.sources.tables import Landing
from stockflow.workspace import saved, stage

# From this date the stock comes from separate light and heavy workbooks.
CLASS_SPLIT_STOCK = "2024-10-31"
# From this month new registrations come from separate light and heavy workbooks.
CLASS_SPLIT_FLOW = "2024-10-01"

WEIGHT_CLASSES = ["lette", "tunge"]
# The body types that the report follows over the years.
REPORTED_BODY_TYPES = ["RENOVATIONSAGGREGAT", "KOELEANLAEG", "LUKKET_KASSE", "LAESSEBAGSMAEK", "TANK", "LAESSEKRAN"]


def kept_at_cutover(rows: DataFrame, period: str = "snapshot", cutover: str = CLASS_SPLIT_STOCK) -> DataFrame:
    """Rows of unclassed workbooks before the cut-over, of light and heavy ones from it."""
    classed = F.col(period) >= F.lit(cutover).cast("date")
    return rows.filter(F.when(classed, F.col("weight_class").isin(WEIGHT_CLASSES)).otherwise(F.col("weight_class") == "alle"))


def spliced_stock(stock: DataFrame) -> DataFrame:
    """One national series: unclassed workbooks before the cut-over, light plus heavy from it."""
    return kept_at_cutover(stock).groupBy("snapshot", "body_type", "fuel_group").agg(F.sum("count").alias("count"))


def _totals(spliced: DataFrame) -> DataFrame:
    return spliced.filter((F.col("body_type") == "TOTAL") & F.col("fuel_group").isNotNull())


def yearly_stock(spliced: DataFrame) -> DataFrame:
    rows = _totals(spliced)
    newest = rows.select(F.max("snapshot")).scalar()
    kept = rows.filter((F.month("snapshot") == 12) | (F.col("snapshot") == newest))
    kept = kept.select("snapshot", period_end_label("snapshot").alias("label"), "fuel_group",
                       F.col("count").alias("stock"))
    return metrics.with_share(kept, "stock", ["snapshot"], "share", None)


def year_end_stock(rows: DataFrame, by: str, digits: int | None = 1) -> DataFrame:
    """Stock per ``by`` and fuel group at each December's last and the newest snapshot, with shares within ``by``."""
    newest = rows.select(F.max("snapshot")).scalar()
    counts = rows.filter((F.month("snapshot") == 12) | (F.col("snapshot") == newest)).groupBy(
        by, "snapshot", "fuel_group").agg(F.sum("count").alias("stock"))
    last = F.max("snapshot").over(Window.partitionBy(F.trunc("snapshot", "month")))
    kept = counts.withColumn("last", last).filter("snapshot = last").select(
        by, "snapshot", period_end_label("snapshot").alias("label"), "fuel_group", "stock")
    return metrics.with_share(kept, "stock", [by, "snapshot"], "share", digits)


def stock_by_weight_class(stock: DataFrame, digits: int | None = 1) -> DataFrame:
    return year_end_stock(_totals(stock).filter(F.col("weight_class").isin(WEIGHT_CLASSES)), "weight_class", digits)


def stock_by_body_type(spliced: DataFrame, body_types: Sequence[str] = REPORTED_BODY_TYPES) -> DataFrame:
    rows = spliced.filter(F.col("body_type").isin(list(body_types)) & F.col("fuel_group").isNotNull())
    return year_end_stock(rows, "body_type")


def ytd(spliced: DataFrame) -> DataFrame:
    rows = _totals(spliced)
    monthly = rows.groupBy("fuel_group", F.trunc("snapshot", "month").alias("period")).agg(
        F.max_by("count", "snapshot").alias("count"))
    return metrics.ytd_change(monthly, "period", "fuel_group", "count").select(
        "fuel_group", "year", "level", "change")


def change_since_previous(spliced: DataFrame) -> DataFrame:
    rows = spliced.filter(F.col("body_type") == "TOTAL")
    latest = rows.select(F.max("snapshot")).scalar()
    previous = rows.filter(F.col("snapshot") < latest).select(F.max("snapshot")).scalar()
    both = rows.filter((F.col("snapshot") == latest) | (F.col("snapshot") == previous))
    per_group = both.groupBy("fuel_group").agg(
        F.sum(F.when(F.col("snapshot") == latest, F.col("count")).otherwise(F.lit(0))).alias("latest_count"),
        F.sum(F.when(F.col("snapshot") == previous, F.col("count")).otherwise(F.lit(0))).alias("previous_count"))
    return per_group.filter(previous.isNotNull()).select(
        "fuel_group", latest.alias("latest"), previous.alias("previous"),
        F.col("latest_count").cast("bigint").alias("latest_count"),
        F.col("previous_count").cast("bigint").alias("previous_count"),
        (F.col("latest_count") - F.col("previous_count")).cast("bigint").alias("change"))


def monthly_totals(spliced: DataFrame) -> DataFrame:
    """National truck stock per month (latest snapshot of the month) and fuel group, plus all fuels together."""
    rows = _totals(spliced).withColumn("period", F.trunc("snapshot", "month"))
    per_group = rows.groupBy("period", "fuel_group").agg(F.max_by("count", "snapshot").alias("value"))
    whole = rows.groupBy("period", "snapshot").agg(F.sum("count").alias("count")).groupBy("period").agg(
        F.max_by("count", "snapshot").alias("value")).withColumn("fuel_group", F.lit(ALL_FUELS))
    return per_group.unionByName(whole)


def body_stock_latest(spliced: DataFrame) -> DataFrame:
    newest = spliced.select(F.max("snapshot")).scalar()
    rows = spliced.filter((F.col("snapshot") == newest) & (F.col("body_type") != "TOTAL"))
    return rows.groupBy("body_type").agg(F.sum("count").alias("stock")).select(
        "body_type", display_label("body_type").alias("display"), "stock")


def _monthly_flows(new: DataFrame, body_types: Sequence[str]) -> DataFrame:
    return new.filter(F.col("body_type").isin(list(body_types)) & F.col("fuel_group").isNotNull()).withColumn(
        "period", F.trunc("date_from", "month"))


def spliced_flows(new: DataFrame, body_types: Sequence[str] = ("TOTAL",)) -> DataFrame:
    rows = kept_at_cutover(_monthly_flows(new, body_types), "period", CLASS_SPLIT_FLOW)
    return rows.groupBy("period", "body_type", "fuel_group").agg(F.sum("count").alias("count"))


def sales_year_plus_latest(new: DataFrame) -> DataFrame:
    return metrics.year_plus_latest(spliced_flows(new), "period", "fuel_group", "count").select(
        "kind", "year", "label", "fuel_group", "registrations", "share")


def sales_by_weight_class(new: DataFrame) -> DataFrame:
    """Yearly and newest-month new trucks per fuel group, light and heavy trucks apart."""
    rows = _monthly_flows(new, ["TOTAL"]).filter(F.col("weight_class").isin(WEIGHT_CLASSES))
    return metrics.year_plus_latest(rows, "period", "fuel_group", "count", by=["weight_class"])


def sales_by_body_type(new: DataFrame, body_types: Sequence[str] = REPORTED_BODY_TYPES) -> DataFrame:
    """Yearly and newest-month new trucks per body type and fuel group."""
    return metrics.year_plus_latest(spliced_flows(new, body_types), "period", "fuel_group", "count", by=["body_type"])


def flows_and_levels(flows: DataFrame, levels: DataFrame, by: str) -> DataFrame:
    """Registrations ('new') and stock of the same breakdown as one table."""
    new = flows.select(F.lit("new").alias("measure"), by, "year", "label", "fuel_group",
                       F.col("registrations").alias("count"), "share")
    return new.unionByName(levels.select(F.lit("stock").alias("measure"), by, F.year("snapshot").alias("year"), "label",
                                         "fuel_group", F.col("stock").alias("count"), "share"))


def light_new_monthly(new: DataFrame) -> DataFrame:
    rows = new.filter((F.col("weight_class") == "lette") & (F.col("body_type") == "TOTAL"))
    return rows.groupBy(F.trunc("date_from", "month").alias("period"), "fuel_group").agg(
        F.sum("count").alias("count"))


# ---- queries over a data folder -------------------------------------------------------------

def _stock(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    stock = workbooks.truck_stock(Landing(spark, base_dir).sheet_rows)
    return stage(stock) if staged else stock


def _new(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    new = workbooks.truck_new(Landing(spark, base_dir).sheet_rows)
    return stage(new) if staged else new


def truck_stock_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """All truck stock workbooks as counts per area, snapshot, weight class, body type and fuel group, written as a table."""
    return saved(_stock(spark, base_dir, staged=False), "truck_stock")


def truck_new_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """All truck registration workbooks as counts per area, month, weight class, body type and fuel group, written as a table."""
    return saved(_new(spark, base_dir, staged=False), "truck_new")


def truck_stock_spliced(spark: SparkSession, base_dir: str) -> DataFrame:
    """National truck stock as one series across the light/heavy split of 31 October 2024."""
    return spliced_stock(_stock(spark, base_dir, staged=False))


def truck_stock_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """National truck stock per fuel group at each December and the newest snapshot, with shares."""
    return yearly_stock(spliced_stock(_stock(spark, base_dir)))


def truck_ytd_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in national truck stock per fuel group since the previous December, per year."""
    return ytd(spliced_stock(_stock(spark, base_dir)))


def truck_change_since_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in national truck stock per fuel group between the two newest snapshots."""
    return change_since_previous(spliced_stock(_stock(spark, base_dir)))


def truck_body_stock_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """National truck stock per body type at the newest snapshot, with Danish display names."""
    return body_stock_latest(spliced_stock(_stock(spark, base_dir)))


def truck_sales_year_plus_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly new trucks per fuel group plus the newest month, with shares."""
    return sales_year_plus_latest(_new(spark, base_dir))


def truck_weight_class_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly and newest registrations and stock of light and heavy trucks per fuel group, with shares."""
    return flows_and_levels(sales_by_weight_class(_new(spark, base_dir)), stock_by_weight_class(_stock(spark, base_dir), None),
                            "weight_class")


def truck_body_type_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly and newest registrations and stock of every truck body type per fuel group, with shares within the type."""
    apart = F.col("body_type") != "TOTAL"
    new, stock = _new(spark, base_dir).filter(apart), spliced_stock(_stock(spark, base_dir)).filter(apart)
    new = kept_at_cutover(new.filter("fuel_group IS NOT NULL").withColumn("period", F.trunc("date_from", "month")), "period",
                          CLASS_SPLIT_FLOW)
    both = flows_and_levels(metrics.year_plus_latest(new, "period", "fuel_group", "count", by=["body_type"]),
                            year_end_stock(stock.filter("fuel_group IS NOT NULL"), "body_type"), "body_type")
    return both.select("measure", "body_type", F.col("body_type").isin(REPORTED_BODY_TYPES).alias("selected"), "year", "label",
                       "fuel_group", "count", "share")


def light_truck_new_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly new light trucks (4,250 kg or less) per fuel group."""
    return light_new_monthly(_new(spark, base_dir, staged=False))
