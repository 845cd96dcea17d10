"""Rail operator returns: stacked workbook tables, monthly report text and report links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import month_number_from_name
from stockflow.functions.numbers import parse_int_text
from stockflow.rules import RAIL_STOCK_TYPES, RAIL_TRAIN_TYPES, recode
from stockflow.sources.workbooks import RAIL, cell

FOOTER = "Beregningsprincipper generelt:"
REMARKS = "Bemærkninger"
BLOCK_MARKER = r"^Tabel ([0-9]+)$"
LAST_DATA_COLUMN = 14

REPORT_PATH = r"^rapporter/([^/]+)/trafikrapport_([a-zæøå]+)_([0-9]{4})\.pdf$"
WORKBOOK_PATH = r"^Togkontoret/([^/]+)/[^/]+/[^/]*_([a-zæøå]+)_([0-9]{4})\.xlsx$"


def sheet_blocks(rows: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Splits every rail sheet into long rows of table, title, row label, column and value.

    A sheet is cut at its footer sentinel; blank and remark rows are dropped; a
    'Tabel n' row opens block n, whose next remaining rows are the title and
    the header, and the rest its data rows.  All of it happens in one pass over
    each sheet in row order, after a single shuffle; a workbook format bounds a
    sheet to about a million rows.
    """
    rail = rows.filter(F.col("path").startswith(RAIL))
    if sheets is not None:
        rail = rail.filter(F.col("sheet").isin(list(sheets)))
    in_sheet = Window.partitionBy("path", "sheet").orderBy("row_no")
    footers = F.count(F.when(cell(1) == FOOTER, F.lit(1))).over(in_sheet)
    kept = rail.withColumn("__footers", footers).filter(
        (F.col("__footers") == 0) & F.exists("cells", lambda c: c.isNotNull())
        & F.coalesce(cell(1) != REMARKS, F.lit(True)))

    number = F.regexp_extract(F.coalesce(cell(1), F.lit("")), BLOCK_MARKER, 1)
    opened = F.when(number != "", F.struct(F.col("row_no").alias("start"), number.try_cast("int").alias("table_no")))
    blocks = kept.withColumn("__block", F.last(opened, ignorenulls=True).over(in_sheet)).filter(
        F.col("__block").isNotNull())
    in_block = Window.partitionBy("path", "sheet", "__block").orderBy("row_no")
    numbered = blocks.withColumn("__row", F.dense_rank().over(in_block))
    title = F.first(F.when(F.col("__row") == 2, F.struct(cell(1).alias("text"))), ignorenulls=True).over(in_block)
    header = F.first(F.when(F.col("__row") == 3, F.col("cells")), ignorenulls=True).over(in_block)
    data = numbered.withColumn("__title", title).withColumn("__header", header).filter(F.col("__row") > 3)
    positions = F.sequence(F.lit(2), F.lit(LAST_DATA_COLUMN))
    exploded = data.select("path", "sheet", F.col("__block.table_no").alias("table_no"),
                           F.col("__title.text").alias("title"), cell(1).alias("row_label"), "cells", "__header",
                           F.explode(positions).alias("__pos"))
    return exploded.select(
        "path", "sheet", "table_no", "title", "row_label",
        F.try_element_at("__header", F.col("__pos")).alias("col"),
        F.try_element_at("cells", F.col("__pos")).alias("value"))


def report_lines(pages: DataFrame, page: int, join_hyphens: bool) -> DataFrame:
    """Lines of one page of every monthly report, with operator, year and month from the path."""
    p = F.col("path")
    docs = pages.filter(p.startswith("rapporter/") & (F.col("page") == page) & p.rlike(REPORT_PATH))
    text = F.regexp_replace("text", r"-\n", "") if join_hyphens else F.col("text")
    return docs.select(
        F.regexp_extract(p, REPORT_PATH, 1).alias("operator"),
        F.regexp_extract(p, REPORT_PATH, 3).cast("int").alias("aar"),
        month_number_from_name(F.regexp_extract(p, REPORT_PATH, 2)).alias("month"),
        F.posexplode(F.split(text, "\n")).alias("line_pos", "line")).withColumn(
        "tokens", F.split(F.trim("line"), r"\s+"))


def _decimal_comma(c):
    t = F.replace(c, F.lit(","), F.lit("."))
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.cast("double"))


def tok(i: int):
    return F.try_element_at("tokens", F.lit(i))


def punctuality_lines(pages: DataFrame) -> DataFrame:
    lines = report_lines(pages, 1, True).filter(F.try_element_at("tokens", F.lit(2)) == "KUNDEPUNKTLIGHED")
    return lines.select(
        "operator", "aar", "month", tok(1).alias("train"),
        recode(tok(1), mapping=RAIL_TRAIN_TYPES).alias("tog_type"),
        _decimal_comma(tok(3)).alias("month_pct"), _decimal_comma(tok(5)).alias("ytd_pct"),
        _decimal_comma(tok(7)).alias("target_pct"))


def stock_type(name) -> Column:
    """The one name of a rolling-stock type, whichever source it comes from."""
    return recode(name, mapping=RAIL_STOCK_TYPES)


def reliability_lines(pages: DataFrame) -> DataFrame:
    lines = report_lines(pages, 8, False)
    lines = lines.filter((F.col("line_pos") >= 4) & (F.col("line_pos") <= 11) & (F.size("tokens") >= 3))
    first = F.element_at("tokens", 1)
    return lines.select("operator", "aar", "month", stock_type(first).alias("stock_type"),
                        parse_int_text(F.element_at("tokens", 3)).alias("km"))


def pdf_links(link_pages: DataFrame) -> DataFrame:
    """Distinct report files linked from the pages, made absolute, with the number of pages linking them."""
    href = r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    found = link_pages.select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(href), 0)).alias("tag"))
    value = F.coalesce(F.nullif(F.regexp_extract("tag", href, 1), F.lit("")), F.regexp_extract("tag", href, 2))
    links = found.select("url", value.alias("href")).filter(F.col("href").endswith(".pdf"))
    host = F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    absolute = F.when(F.col("href").startswith("http"), F.col("href")).otherwise(
        F.concat(host, F.when(F.col("href").startswith("/"), F.lit("")).otherwise(F.lit("/")), F.col("href")))
    per = links.select(F.col("url").alias("page"), absolute.alias("url")).groupBy("url").agg(
        F.countDistinct("page").cast("int").alias("pages"))
    return per.select("url", F.regexp_extract("url", r"([^/]*)$", 1).alias("file_name"), "pages")


def workbook_files(blocks: DataFrame) -> DataFrame:
    """Operator, year and month of each rail workbook path; paths of another form are left out."""
    p = F.col("path")
    return blocks.filter(p.rlike(WORKBOOK_PATH)).select(
        "path", F.regexp_extract(p, WORKBOOK_PATH, 1).alias("operator"),
        F.regexp_extract(p, WORKBOOK_PATH, 3).cast("int").alias("aar"),
        month_number_from_name(F.regexp_extract(p, WORKBOOK_PATH, 2)).alias("file_month"))
