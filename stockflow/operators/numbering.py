"""Gapless row numbers over a whole table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.workspace import new_run_dir

#: ``monotonically_increasing_id`` holds the partition above this many bits and the row's place in it below.
PLACE_BITS = 33


def numbered(df: DataFrame, order: list[str | Column], name: str, by: str | None = None) -> DataFrame:
    """Adds ``name``: each row's number from 1, in the given order, for each value of ``by`` or over all rows.

    Rows are sorted into ranges over many tasks and written once, with their
    place in their range.  What the earlier ranges hold, a prefix sum over one
    count per range, is added on reading.  Rows that are equal in ``order`` are
    numbered in any order; an empty table stays empty.  ``by`` is for a column
    with a few values, which must not be null.
    """
    keys = [by, *order] if by else order
    spark = df.sparkSession
    path = new_run_dir(spark, "numbered")
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("__place", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.schema(df.withColumn("__place", F.lit(0).cast("long")).schema).parquet(path)
    rows = rows.withColumn("__range", F.shiftright("__place", PLACE_BITS))
    group = [by] if by else []
    ranges = rows.groupBy("__range", *group).agg(F.count("*").alias("__rows"), F.min("__place").alias("__first"))
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows")
    return (rows.join(F.broadcast(ranges), ["__range", *group])
            .withColumn(name, F.col("__place") - F.col("__first") + F.col("__before") + 1)
            .select(*df.columns, name))
