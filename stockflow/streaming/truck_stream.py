"""Truck stock workbooks ingested incrementally as their rows land.

A workbook's rows may arrive over several batches.  Each batch stores its
truck rows in buckets by path, then recounts every workbook it touched from all
of that workbook's rows so far, reading only the buckets of these workbooks.
The tidy table takes each workbook's most recent count, so a workbook is never
counted twice, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stockflow.functions.text import file_name
from stockflow.sources import workbooks
from stockflow.sources.tables import Landing
from stockflow.streaming.store import read_batches, run_available, stream_reader, table_source, write_batch
from stockflow.workspace import job_dir

#: Folders over which the stored rows are spread by path; a batch reads only those that it touches.
BUCKETS = 256
TIDY_KEY = ["area", "snapshot", "weight_class", "body_type", "fuel_group"]


def _truck_stock_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("path").startswith(workbooks.TRUCKS) & file_name(F.col("path")).startswith("Bestand"))


def ingest_truck_stock(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Folds all workbook rows available under ``source_dir`` into the tidy truck stock table, which it returns."""
    root = root.rstrip("/")
    rows_root, counts_root = f"{root}/rows", f"{root}/per_file"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    bucket = F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int").alias("bucket")

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = _truck_stock_rows(batch).select("*", bucket)
        write_batch(arrived.repartition("bucket"), rows_root, batch_id, ["bucket"])
        stored = read_batches(spark, rows_root, StructType([*schema, StructField("bucket", IntegerType())]), upto=batch_id)
        touched = stored.filter(F.col("batch") == batch_id).select("path", "bucket").distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        rows = (stored.filter(F.col("bucket").isin(buckets)).join(touched.select("path"), "path", "left_semi")
                .drop("batch", "bucket").dropDuplicates(["path", "sheet", "row_no"]))
        write_batch(workbooks.truck_stock_per_file(rows), counts_root, batch_id)

    run_available(stream_reader(spark, source_dir, file_glob, max_files_per_trigger), apply, f"{root}/_checkpoint")
    counts = spark.read.parquet(counts_root)
    newest = counts.groupBy(F.col("path").alias("__p")).agg(F.max("batch").alias("__b"))
    latest = counts.join(newest, (counts["path"] == newest["__p"]) & (counts["batch"] == newest["__b"]))
    return latest.groupBy(*TIDY_KEY).agg(F.sum("count").alias("count"))


def truck_stock_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tidy truck stock table built by streaming the landed workbook rows."""
    landed = Landing(spark, base_dir).path("sheet_rows")
    return ingest_truck_stock(spark, table_source(landed), job_dir(spark, "truck_stock_ingest_stream", landed))
