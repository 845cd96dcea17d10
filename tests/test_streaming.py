"""Streaming jobs: any batch split, late restatements, stop and restart equal the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stockflow.plans import trucks
from stockflow.sources import cube
from stockflow.streaming import truck_stream
from tests.conftest import rows_of


def landing_in_parts(spark, data_root, table, parts):
    """Copies one landed table into ``parts`` files (shuffled rows) and returns the folder and the files."""
    src = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    staged = os.path.join(tempfile.mkdtemp(prefix="stockflow-split-"), table)
    src.withColumn("__part", (F.rand(11) * parts).cast("int")).write.partitionBy("__part").parquet(staged)
    return src, [f"{staged}/__part={i}" for i in range(parts) if os.path.isdir(f"{staged}/__part={i}")]


def move_in(files, landing):
    """Lands the given staged part folders' files in the stream's input folder, one new file each."""
    for i, folder in enumerate(files):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(landing, f"{os.path.basename(folder)}-{i}-{name}"))


def test_truck_stream_counts_each_workbook_once(spark, data_root):
    src, parts = landing_in_parts(spark, data_root, "sheet_rows", 3)
    landing = tempfile.mkdtemp(prefix="stockflow-land-")
    state = tempfile.mkdtemp(prefix="stockflow-state-")
    move_in(parts[:1], landing)
    truck_stream.ingest_truck_stock(spark, landing, state, "*.parquet", max_files_per_trigger=1)
    move_in(parts[1:], landing)
    got = truck_stream.ingest_truck_stock(spark, landing, state, "*.parquet", max_files_per_trigger=1)
    want = trucks.workbooks.truck_stock(src)
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())


def folder_tables(spark, data_root, base, *tables):
    """A data folder whose tables are folders of several files."""
    for table in tables:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{base}/{table}.parquet")
    return str(base)


def test_truck_stream_reads_a_table_of_several_files(spark, data_root, tmp_path):
    base = folder_tables(spark, data_root, tmp_path, "sheet_rows")
    got = truck_stream.truck_stock_ingest_stream(spark, base)
    want = trucks.workbooks.truck_stock(spark.read.parquet(f"{base}/sheet_rows.parquet"))
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())
