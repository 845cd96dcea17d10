"""Shared working folder of a job: checkpoints, stream state and written datasets.

The folder comes from the session's ``spark.checkpoint.dir`` (on a cluster, a
shared file system).  Only a local-mode session without that setting gets a
fresh local folder, so tests and laptops work without set-up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stockflow jobs")
        root = tempfile.mkdtemp(prefix="stockflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared working folder."""
    return f"{checkpoint_root(spark)}/stockflow/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder in which a job over these input files keeps its progress.

    The same files give the same folder, so a job that stopped goes on where it
    was.  A file that was added, replaced or removed gives another one.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(inputs))
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    return f"{checkpoint_root(spark)}/stockflow/{name}/input{state or 0}"


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first row was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def saved(df: DataFrame, name: str, table: str = "table") -> DataFrame:
    """Writes a result as a table in a new folder of the shared working folder, and reads it from there."""
    path = f"{new_run_dir(df.sparkSession, name)}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate result reliably and cut its lineage.

    Used for period-grain tables that several parts of a report read; they are
    computed once and read back from the shared checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Makes a Python package importable on executors by shipping it as a zip once per session.

    Python code that runs inside tasks (Arrow-batched UDFs) imports its
    helpers by module name, so the package must be on the executors' path.
    """
    import os
    import shutil

    if package_dir is None:
        package_dir = os.path.dirname(os.path.abspath(__file__))
    package_dir = os.path.abspath(package_dir)
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="stockflow-pkg-")
    archive = shutil.make_archive(os.path.join(staging, os.path.basename(package_dir)), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
