"""The climate projection CSV family: one file per dataset and vintage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import squish
from stockflow.rules import FORECAST_FUEL_RENAMES, recode

# Files are named '<dataset>_<vintage>.csv', e.g. 'salg_kf25.csv'; re-deliveries like 'salg_kf24 (1).csv' are not.
FAMILY_FILE = r"^(bestand|salg|udledninger)_(kf[0-9]{2})\.csv$"


def family_rows(rows: DataFrame) -> DataFrame:
    """Rows of properly named files, tagged with dataset and vintage, fuel names harmonised."""
    fn = F.col("file_name")
    named = rows.filter(fn.rlike(FAMILY_FILE))
    return named.select(
        F.regexp_extract(fn, FAMILY_FILE, 1).alias("dataset"),
        F.regexp_extract(fn, FAMILY_FILE, 2).alias("vintage"),
        "sektor", "type", "underkat",
        squish(recode("drivmiddel", mapping=FORECAST_FUEL_RENAMES)).alias("drivmiddel"),
        "aar", "vaerdi")


def newest_vintage(family: DataFrame, datasets: list[str]):
    """Scalar column: the highest vintage present among ``datasets``."""
    return family.filter(F.col("dataset").isin(datasets)).select(F.max("vintage")).scalar()


def vehicles_by_fuel(family: DataFrame, vintage=None) -> DataFrame:
    """Stock and sales per vehicle type, fuel and year, summed over subcategories.

    Rows that are both the subcategory total and the all-fuels total are
    dropped; the all-fuels rows of the subcategories then sum to the type's total.
    """
    rows = family.filter(F.col("dataset").isin("bestand", "salg"))
    if vintage is not None:
        rows = rows.filter(F.col("vintage") == vintage)
    both_totals = F.coalesce((F.col("underkat") == "Total") & (F.col("drivmiddel") == "Drivmidler i alt"),
                             F.lit(False))
    rows = rows.filter(~both_totals)
    return rows.groupBy("vintage", "dataset", "type", "drivmiddel", "aar").agg(F.sum("vaerdi").alias("vaerdi"))
