"""Helpers for tables of texts: stable keys, stored intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.workspace import new_run_dir, ship_package

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Texts are handed to Python in batches of this size, so that a worker's memory does not follow their length.
BATCH_BYTES = "16m"


def prepare_workers(spark: SparkSession) -> None:
    """Makes this package importable on executors and keeps the session's Arrow batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder for tables that nothing reads after the block; it is removed then."""
    folder = new_run_dir(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Writes a table to the job's shared folder and reads it back: lineage ends there, and lost executors cost nothing.

    A table in a scratch ``folder`` goes with it.  Nothing reads the shuffle
    files of the write again, so Spark removes them right after it.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_run_dir(spark, name)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """All columns as one struct ``doc``, beside which other columns may have any name, and the row's key as in :func:`keyed`."""
    doc = docs.select(F.struct("*").alias("doc"))
    return doc.select("doc", F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("doc.text").alias("print"))


def keyed(docs: DataFrame) -> DataFrame:
    """``id`` (-1 for null), ``print`` (a fingerprint of the text) and ``text`` of every row with a text.

    Rows that repeat an id with other texts stay apart this way.
    """
    return docs.filter("text IS NOT NULL").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("print"), "text")
