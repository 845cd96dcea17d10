"""Access to the landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("cube_cells", "cube_labels", "sheet_rows", "page_text", "link_pages", "forecast_rows", "run_log")


class Landing:
    """The landed tables under ``base_dir``, each a Parquet dataset named ``<table>.parquet``.

    Reads are lazy: nothing is scanned until a query runs, and each query's
    filters and projections reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return self.table(name)
        raise AttributeError(name)
