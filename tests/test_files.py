"""File inputs and outputs: listings, decimal-comma CSV, file families, sorted delimited files and bundles."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from stockflow.sources import forecast
from stockflow.sources.files import list_files, read_file_family

FAMILY = StructType([StructField("sektor", StringType()), StructField("type", StringType()),
                     StructField("underkat", StringType()), StructField("drivmiddel", StringType()),
                     StructField("aar", IntegerType()), StructField("vaerdi", DoubleType())])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_file_family_reads_only_proper_names(spark):
    root = tempfile.mkdtemp(prefix="stockflow-family-")
    head = "sektor;type;underkat;drivmiddel;aar;vaerdi\n"
    write(f"{root}/a/bestand_kf25.csv", head + ";Personbiler;Små;Øvrige;2025;1,5\n;Personbiler;Små;El;2026;x\n")
    write(f"{root}/salg_kf24 (1).csv", head + ";Personbiler;Total;Total;2025;9\n")
    write(f"{root}/salg_kf24.csv", head + ";Personbiler;Total;Total;2025;7\n")
    write(f"{root}/noter.txt", "not data")
    rows = read_file_family(spark, root, r"^(bestand|salg|udledninger)_kf[0-9]{2}\.csv$", FAMILY, sep=";")
    got = sorted((r.file_name, r.drivmiddel, r.aar, r.vaerdi) for r in rows.collect())
    assert got == [("bestand_kf25.csv", "El", 2026, None), ("bestand_kf25.csv", "Øvrige", 2025, 1.5),
                   ("salg_kf24.csv", "Total", 2025, 7.0)]
    tagged = forecast.family_rows(rows).collect()
    assert sorted((r.dataset, r.vintage, r.drivmiddel) for r in tagged)[0] == ("bestand", "kf25", "El")
    names = sorted(r.file_name for r in list_files(spark, root, "*.csv").collect())
    assert names == ["bestand_kf25.csv", "salg_kf24 (1).csv", "salg_kf24.csv"]
