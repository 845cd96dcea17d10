"""File-based inputs: listings, semicolon CSV with decimal commas, and file families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from stockflow.functions.numbers import parse_decimal_text


def decoded_name(path: Column) -> Column:
    """File name from a file URI, percent-escapes decoded ('+' is kept as a plus)."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, root: str, pattern: str = "*", name_regex: str | None = None) -> DataFrame:
    """Files under ``root`` (recursively) as (path, file_name, modified, length); contents are not read.

    ``pattern`` is a glob on file names and ``name_regex`` an optional further
    regular expression on them (lookarounds allowed).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(root).select("path", F.col("modificationTime").alias("modified"), "length"))
    files = files.withColumn("file_name", decoded_name(F.col("path")))
    if name_regex is not None:
        files = files.filter(F.col("file_name").rlike(name_regex))
    return files.select("path", "file_name", "modified", "length")


def _parsed(col: str, dtype: DataType):
    if isinstance(dtype, (DoubleType, FloatType)) or dtype.typeName() == "decimal":
        return parse_decimal_text(col).cast(dtype).alias(col)
    return F.col(col).try_cast(dtype).alias(col)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                   header: bool = True) -> DataFrame:
    """Delimited text read as strings, then typed: numbers may use a decimal comma; bad values become NULL."""
    raw = (spark.read.option("header", header).option("sep", sep).option("encoding", "UTF-8")
           .csv(path, schema=", ".join(f"`{f.name}` string" for f in schema.fields)))
    return raw.select(*[_parsed(f.name, f.dataType) for f in schema.fields])


def read_file_family(spark: SparkSession, root: str, name_regex: str, schema: StructType, sep: str = ",",
                     header: bool = True) -> DataFrame:
    """All CSV files under ``root`` whose names match ``name_regex``, tagged with ``file_name``.

    Only matching files are read: the listing is filtered before any content
    is opened, and each row carries the name of the file it came from.
    """
    names = [r.path for r in list_files(spark, root, "*.csv", name_regex).select("path").collect()]
    if not names:
        return spark.createDataFrame([], StructType([*schema.fields]).add("file_name", "string"))
    df = (spark.read.option("header", header).option("sep", sep)
          .csv(names, schema=", ".join(f"`{f.name}` string" for f in schema.fields))
          .withColumn("file_name", decoded_name(F.col("_metadata.file_path"))))
    return df.select(*[_parsed(f.name, f.dataType) for f in schema.fields], "file_name")
