"""Published figures as they were known when a report ran, beside what later downloads made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans.cars import NEW, STOCK, car_slice
from stockflow.sources import cube
from stockflow.sources.tables import Landing


def first_runs(log: DataFrame, report: str) -> DataFrame:
    """The earliest run of a report for each data month."""
    runs = log.filter((F.col("type") == report) & F.col("koersels_dato").isNotNull())
    return runs.groupBy("aarmd").agg(F.min("koersels_dato").alias("koersels_dato"))


def figures_revised(log: DataFrame, cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Car stock and new cars per area and fuel group in each logged month: as published and as known now.

    A month has one run, so every restatement meets at most one, and a single
    aggregate per cell finds both its newest value and the newest at that run.
    """
    rows = cube.valid_rows(cells.filter(car_slice()), labels).join(first_runs(log, "Personbil"), F.col("tid") == F.col("aarmd"))
    order, landed = cube.restatement_order(), F.col("loaded_at") <= F.col("koersels_dato")
    per_cell = rows.repartition(*cube.CELL_KEY).groupBy(*cube.CELL_KEY, "aarmd", "koersels_dato").agg(
        F.max_by("value", order).alias("latest"), F.max_by("value", F.when(landed, order)).alias("published"),
        F.max(landed).alias("landed"))
    measure = F.when(F.col("cube") == "BST10", STOCK).otherwise(NEW).alias("measure")
    sums = cube.with_fuel_group(per_cell, labels).groupBy("aarmd", "koersels_dato", measure, "area", "fuel_group").agg(
        F.when(F.max("landed"), F.sum(F.coalesce("published", F.lit(0)))).alias("published"),
        F.sum(F.coalesce("latest", F.lit(0))).alias("latest"))
    return sums.withColumn("revision", F.col("latest") - F.col("published"))


def published_figures_revised(spark: SparkSession, base_dir: str) -> DataFrame:
    """How later downloads revised the figures of every logged car report run."""
    land = Landing(spark, base_dir)
    return figures_revised(land.run_log, land.cube_cells, land.cube_labels)
