"""Rail report datasets: tidy punctuality and reliability series and the report views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import DANISH_MONTH_ABBR, month_number_from_abbr
from stockflow.functions.numbers import parse_decimal_text
from stockflow.operators.numbering import numbered
from stockflow.operators.timeseries import latest_rows
from stockflow.sinks.files import write_delimited
from stockflow.sources import rail
from stockflow.sources.tables import Landing
from stockflow.workspace import new_run_dir, stage

PUNCTUALITY_SHEETS = ["Kundepunktlighed", "Kunderettidighed"]
RELIABILITY_SHEET = "MDBF"
YTD = "aar_til_dato"
# From this year a blank month is left out instead of kept as a null value.
BLANKS_DROPPED_FROM = 2024


def _abbr(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in DANISH_MONTH_ABBR]), month)


def newest_workbooks(rows: DataFrame) -> DataFrame:
    """Per operator and year, the rail workbook whose file name carries the latest month.

    Chosen from the distinct paths alone, before any cell is parsed.
    """
    files = rail.workbook_files(rows.filter(F.col("path").startswith("Togkontoret/")).select("path").distinct())
    return latest_rows(files, "file_month", ["operator", "aar"])


def _newest_workbook_rows(rows: DataFrame, sheets: list[str]) -> tuple[DataFrame, DataFrame]:
    files = newest_workbooks(rows)
    chosen = files.select(F.col("path").alias("__p"), "operator", "aar", "file_month")
    picked = rows.join(chosen.select("__p"), rows["path"] == chosen["__p"], "left_semi")
    blocks = rail.sheet_blocks(picked, sheets)
    blocks = blocks.join(chosen, blocks["path"] == chosen["__p"]).drop("__p")
    newest = files.groupBy(F.col("operator").alias("__op")).agg(
        F.max(F.col("aar") * 12 + F.col("file_month")).alias("__newest"))
    return blocks, newest


def _maaned(col: Column) -> Column:
    return F.when(col == "År til dato", F.lit(YTD)).otherwise(col)


def _later_reports(lines: DataFrame, newest: DataFrame) -> DataFrame:
    later = lines.join(newest, lines["operator"] == newest["__op"], "left")
    return later.filter(F.col("__newest").isNull() | (F.col("aar") * 12 + F.col("month") > F.col("__newest")))


def punctuality_series(rows: DataFrame, pages: DataFrame) -> DataFrame:
    picked, newest = _newest_workbook_rows(rows, PUNCTUALITY_SHEETS)
    label = F.col("row_label")
    series = (F.when(label.startswith("Kundepunktlighed") | label.startswith("Kunderettidighed"), F.lit("actual"))
              .when(label.startswith("Kontraktkrav"), F.lit("target")))
    pct = F.bround(parse_decimal_text("value"), 1).cast("double")
    book = picked.select("operator", F.col("title").alias("tog_type"), series.alias("series"), "aar",
                         _maaned(F.col("col")).alias("maaned"), pct.alias("pct"))
    book = book.filter(F.col("series").isNotNull() & (F.col("pct").isNotNull() | (F.col("aar") < BLANKS_DROPPED_FROM)))
    reports = _later_reports(rail.punctuality_lines(pages), newest).select(
        "operator", "tog_type", F.lit("actual").alias("series"), "aar", _abbr(F.col("month")).alias("maaned"),
        F.col("month_pct").alias("pct"))
    return book.unionByName(reports)


def reliability_series(rows: DataFrame, pages: DataFrame) -> DataFrame:
    picked, newest = _newest_workbook_rows(rows, [RELIABILITY_SHEET])
    label = F.col("row_label")
    series = F.when(label == "MDBF", F.lit("actual")).when(label.startswith("Kontraktkrav"), F.lit("target"))
    km = F.bround(parse_decimal_text("value"), 0).cast("bigint")
    book = picked.select("operator", rail.stock_type(F.regexp_replace("title", "^Materiel ", "")).alias("stock_type"),
                         series.alias("series"), "aar", _maaned(F.col("col")).alias("maaned"), km.alias("km"))
    book = book.filter(F.col("series").isNotNull() & (F.col("km").isNotNull() | (F.col("aar") < BLANKS_DROPPED_FROM)))
    reports = _later_reports(rail.reliability_lines(pages), newest).select(
        "operator", "stock_type", F.lit("actual").alias("series"), "aar", _abbr(F.col("month")).alias("maaned"),
        "km")
    return book.unionByName(reports)


def _monthly(df: DataFrame) -> DataFrame:
    m = month_number_from_abbr("maaned")
    return df.filter(m.isNotNull()).withColumn("month", m).withColumn("period", F.make_date("aar", "month", F.lit(1)))


def calendar_order() -> Column:
    """Orders month abbreviations by the calendar, the year to date last."""
    return F.coalesce(month_number_from_abbr("maaned"), F.lit(13))


def published_order(kind: str) -> list[str | Column]:
    """The order of a published series: months by the calendar, the year to date last."""
    return ["operator", kind, "series", "aar", calendar_order()]


def target_breaches(series: DataFrame, kind: str = "tog_type", value: str = "pct") -> DataFrame:
    """Means and months below target over an operator's last twelve months and the twelve before, per ``kind``."""
    rows = _monthly(series)
    per_month = rows.groupBy("operator", kind, "period").agg(
        F.max(F.when(F.col("series") == "actual", F.col(value))).alias("actual"),
        F.max(F.when(F.col("series") == "target", F.col(value))).alias("target"))
    periods = rows.select("operator", "period").distinct()
    ranked = periods.withColumn("__rank", F.dense_rank().over(
        Window.partitionBy("operator").orderBy(F.col("period").desc())))
    ranked = ranked.filter(F.col("__rank") <= 24).withColumn(
        "window", F.when(F.col("__rank") <= 12, F.lit("last12")).otherwise(F.lit("prior12")))
    joined = per_month.join(ranked, ["operator", "period"])
    out = joined.groupBy("operator", kind, "window").agg(
        F.avg("actual").alias("mean_actual"), F.avg("target").alias("mean_target"),
        F.count_if(F.col("actual") < F.col("target")).cast("int").alias("breaches"),
        F.count_if(F.col("actual").isNotNull() & F.col("target").isNull()).cast("int").alias("unknown"),
        F.count("actual").alias("__n"))
    return out.filter(F.col("__n") > 0).drop("__n")


def year_overlay(punct: DataFrame) -> DataFrame:
    rows = _monthly(punct).filter(F.col("series") == "actual")
    top = rows.groupBy(F.col("operator").alias("__op")).agg(F.max("aar").alias("__y"))
    joined = rows.join(top, rows["operator"] == top["__op"])
    return joined.filter(F.col("aar") >= F.col("__y") - 3).select(
        "operator", "tog_type", "aar", F.col("month").cast("int").alias("month"), "pct")


def same_month_history(punct: DataFrame) -> DataFrame:
    rows = _monthly(punct)
    top = rows.groupBy(F.col("operator").alias("__op")).agg(F.max("period").alias("__n"))
    joined = rows.join(top, rows["operator"] == top["__op"])
    keep = ((F.col("aar") >= F.year("__n") - 10) & (F.col("aar") <= F.year("__n"))
            & (F.col("month") == F.month("__n")))
    return joined.filter(keep).select("operator", "tog_type", "series", "aar", "pct")


def compare_recent(rel: DataFrame) -> DataFrame:
    actual = rel.filter(F.col("series") == "actual")
    monthly = _monthly(actual)
    top = monthly.groupBy(F.col("operator").alias("__op")).agg(F.max("period").alias("__n"))
    joined = actual.join(top, actual["operator"] == top["__op"], "left")
    m = month_number_from_abbr("maaned")
    period = F.make_date("aar", m, F.lit(1))
    out = joined.groupBy("operator", "stock_type").agg(
        F.max("__n").alias("latest_period"),
        F.max(F.when(m.isNotNull() & (period == F.col("__n")), F.col("km"))).alias("latest_km"),
        F.max(F.when(m.isNotNull() & (period == F.add_months("__n", -1)), F.col("km"))).alias("previous_km"),
        F.max(F.when((F.col("maaned") == YTD) & (F.col("aar") == F.year("__n") - 1), F.col("km"))).alias(
            "last_year_ytd_km"))
    return out.select("operator", "stock_type", "latest_period", "latest_km", "previous_km", "last_year_ytd_km")


# ---- queries over a data folder -------------------------------------------------------------

def _punct(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    land = Landing(spark, base_dir)
    series = punctuality_series(land.sheet_rows, land.page_text)
    return stage(series) if staged else series


def _rel(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    land = Landing(spark, base_dir)
    series = reliability_series(land.sheet_rows, land.page_text)
    return stage(series) if staged else series


def rail_sheet_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked tables of every rail workbook sheet as long rows."""
    return rail.sheet_blocks(Landing(spark, base_dir).sheet_rows)


def pdf_punctuality_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punctuality lines on page 1 of the monthly operator reports, parsed into numbers."""
    return rail.punctuality_lines(Landing(spark, base_dir).page_text)


def pdf_reliability_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling-stock reliability lines on page 8 of the monthly operator reports."""
    return rail.reliability_lines(Landing(spark, base_dir).page_text)


def pdf_link_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct report files linked from the operator web pages, as absolute addresses."""
    return rail.pdf_links(Landing(spark, base_dir).link_pages)


def rail_punctuality_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidy punctuality series per operator: year-end workbooks plus the newest report months, written as a semicolon file."""
    series = _punct(spark, base_dir)
    write_delimited(series, new_run_dir(spark, "Kundepunktlighed"), published_order("tog_type"))
    return series


def rail_reliability_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidy kilometres between incidents per rolling-stock type: workbooks plus newest report months, written as a semicolon file."""
    series = _rel(spark, base_dir)
    write_delimited(series, new_run_dir(spark, "MDBF"), published_order("stock_type"))
    return series


def rail_published_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of both published series with their line numbers; each series is also written as a semicolon file."""
    columns = ["file", "operator", "type", "series", "aar", "maaned", "value"]
    both = [series.withColumnsRenamed({kind: "type", value: "value"}).withColumn("file", F.lit(file)).withColumn(
        "value", F.col("value").cast("double")).select(*columns)
        for file, series, kind, value in (("Kundepunktlighed", _punct(spark, base_dir), "tog_type", "pct"),
                                          ("MDBF", _rel(spark, base_dir), "stock_type", "km"))]
    lines = numbered(both[0].unionByName(both[1]), published_order("type"), "line_no", by="file")
    root = new_run_dir(spark, "rail_published_series")
    for file in ("Kundepunktlighed", "MDBF"):
        write_delimited(lines.filter(F.col("file") == file).select("line_no", *columns[1:]), f"{root}/{file}", ["line_no"])
    return lines.select("file", "line_no", *columns[1:])


def rail_reliability_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean kilometres between incidents, mean target and months below it, last twelve months and the twelve before."""
    return target_breaches(_rel(spark, base_dir), "stock_type", "km")


def rail_target_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean punctuality, mean target and months below target, last twelve months and the twelve before."""
    return target_breaches(_punct(spark, base_dir))


def rail_year_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly punctuality per operator and train type over the last four years."""
    return year_overlay(_punct(spark, base_dir))


def rail_same_month_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punctuality and target in the newest month across the last eleven years."""
    return same_month_history(_punct(spark, base_dir))


def rail_compare_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kilometres between incidents: newest month, the month before and last year's year to date."""
    return compare_recent(_rel(spark, base_dir))
