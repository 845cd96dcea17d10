"""Landed spreadsheet rows: file manifest, header promotion and tidy vehicle tables.

``sheet_rows`` holds one row per workbook sheet row: ``path``, ``sheet``,
``row_no`` (1-based) and ``cells`` (texts left to right).  Workbooks are
selected by path prefix, which reaches the Parquet scan as a pushed filter.
Headers are joined back to their data rows by (path, sheet); the header side
is broadcast only after a row-count check, otherwise the join shuffles and
adaptive execution splits any oversized workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import first_name_date, last_complete_quarter, parse_quarter_header, second_name_date
from stockflow.functions.numbers import parse_int_text
from stockflow.functions.text import file_name, first_match_or_keep, header_name, path_segment
from stockflow.operators.timeseries import latest_rows
from stockflow.rules import FUEL_MATCH, bus_fuel_group, charger_class, truck_fuel_group, used_import_fuel_group

TRUCKS = "Bilstatistik/Lastbil/"
BUSES = "Bilstatistik/Bus/"
USED_IMPORTS = "Bilstatistik/Brugtimport/"
CHARGERS = "Ladeinfrastruktur/"
RAIL = "Togkontoret/"
CHARGER_MAIN = "Ladeinfrastruktur/kommuner_ladeeffekt.xlsx"
CHARGER_EXTRA = "Ladeinfrastruktur/kommuner_ladeeffekt_prew.xlsx"

TOTAL_ROW = "Total for rapport"


def cell(i: int) -> Column:
    """The i-th cell (1-based) of a sheet row, NULL past the end."""
    return F.try_element_at(F.col("cells"), F.lit(i))


def under(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of the workbooks under a path prefix (a filter that reaches the Parquet scan)."""
    return rows.filter(F.col("path").startswith(prefix))


def file_attributes(rows: DataFrame, default_class: str | None = None) -> DataFrame:
    """Per distinct path: file name, area, weight class and file-name dates.

    Parsed once per file rather than once per sheet row, then joined back.
    """
    p = F.col("path")
    fn = file_name(p)
    d1, d2 = first_name_date(fn), second_name_date(fn)
    return rows.select("path").distinct().select(
        "path", fn.alias("file_name"), path_segment(p, 3).alias("area"), weight_class(fn, default_class)
        .alias("weight_class"), d1.alias("date_from"), d2.alias("date_to"))


def selected_files(rows: DataFrame, default_class: str | None = None, name_prefix: str | None = None
                   ) -> DataFrame:
    files = file_attributes(rows, default_class)
    if name_prefix is not None:
        files = files.filter(F.col("file_name").startswith(name_prefix))
    return files


def with_file_attributes(rows: DataFrame, default_class: str | None = None, name_prefix: str | None = None
                         ) -> DataFrame:
    """Rows of the selected files with their file attributes."""
    return rows.join(selected_files(rows, default_class, name_prefix), "path")


def workbook_kind(path: Column) -> Column:
    fn = file_name(path)
    return (
        F.when(path.startswith(TRUCKS) & fn.startswith("Bestand"), F.lit("truck_stock"))
        .when(path.startswith(TRUCKS) & fn.startswith("Nyregistreringer"), F.lit("truck_new"))
        .when(path.startswith(BUSES) & fn.startswith("Bestand"), F.lit("bus_stock"))
        .when(path.startswith(BUSES) & fn.startswith("Nyregistreringer"), F.lit("bus_new"))
        .when(path.startswith(USED_IMPORTS), F.lit("used_import"))
        .when(path.startswith(CHARGERS), F.lit("chargers"))
        .when(path.startswith(RAIL), F.lit("rail"))
    )


def weight_class(fn: Column, default: str | None) -> Column:
    other = F.lit(default) if default is not None else F.lit(None).cast("string")
    return F.when(fn.contains("lette"), F.lit("lette")).when(fn.contains("tunge"), F.lit("tunge")).otherwise(other)


def manifest(rows: DataFrame) -> DataFrame:
    """One row per workbook: kind, area, weight class, file-name dates, sheet and row counts."""
    per_path = rows.groupBy("path").agg(F.countDistinct("sheet").cast("int").alias("sheets"),
                                        F.count(F.lit(1)).alias("rows"))
    p = F.col("path")
    fn = file_name(p)
    d1, d2 = first_name_date(fn), second_name_date(fn)
    return per_path.select(
        "path", fn.alias("file_name"), workbook_kind(p).alias("kind"),
        F.when(p.startswith("Bilstatistik/"), path_segment(p, 3)).alias("area"),
        weight_class(fn, None).alias("weight_class"),
        d1.alias("date_from"), F.coalesce(d2, d1).alias("date_to"), "sheets", "rows")


def latest_files_per_year(man: DataFrame) -> DataFrame:
    """Bus workbooks with the newest file date per area, kind and year; ties all kept."""
    rows = man.filter(F.col("kind").isin("bus_stock", "bus_new") & F.col("date_to").isNotNull()).select(
        "path", "kind", "area", F.year("date_to").alias("year"), "date_to")
    return latest_rows(rows, "date_to", ["area", "kind", "year"])


def header_rows(rows: DataFrame, row_no: int | None = None, first_filled_cell: int | None = None) -> DataFrame:
    """(path, sheet, header_row, header) for a fixed header row or the first row with a filled cell.

    The first filled row is found with a hash aggregate on the row number and
    its cells are then fetched by a join, so no sheet's rows are sorted.
    """
    if row_no is not None:
        return rows.filter(F.col("row_no") == row_no).select(
            "path", "sheet", F.col("row_no").alias("header_row"), F.col("cells").alias("header"))
    first = rows.filter(cell(first_filled_cell).isNotNull()).groupBy(
        F.col("path").alias("__fp"), F.col("sheet").alias("__fs")).agg(F.min("row_no").alias("header_row"))
    joined = rows.join(first, (rows["path"] == first["__fp"]) & (rows["sheet"] == first["__fs"])
                       & (rows["row_no"] == first["header_row"]))
    return joined.select("path", "sheet", "header_row", F.col("cells").alias("header"))


def with_header(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Attaches each sheet's header to its rows after the header row."""
    h = headers.withColumnRenamed("path", "__hp").withColumnRenamed("sheet", "__hs")
    joined = data.join(h, (data["path"] == h["__hp"]) & (data["sheet"] == h["__hs"]))
    return joined.filter(F.col("row_no") > F.col("header_row")).drop("__hp", "__hs")


def normalized_headers(rows: DataFrame) -> DataFrame:
    """Header cells of the vehicle workbooks with their normalised column names."""
    p, fn = F.col("path"), file_name(F.col("path"))
    bus_new = p.startswith(BUSES) & fn.startswith("Nyregistreringer")
    ten = ((p.startswith(TRUCKS) & (fn.startswith("Bestand") | fn.startswith("Nyregistreringer")))
           | (p.startswith(BUSES) & fn.startswith("Bestand")))
    vehicle = rows.filter(p.startswith(TRUCKS) | p.startswith(BUSES))
    heads = vehicle.filter((ten & (F.col("row_no") == 10)) | (bus_new & (F.col("row_no") == 11)))
    return heads.select("path", "sheet", F.posexplode("cells").alias("pos", "raw")).filter(
        F.col("raw").isNotNull()).select("path", "sheet", (F.col("pos") + 1).cast("int").alias("position"),
                                          "raw", header_name("raw").alias("name"))


def _wide_to_long(df: DataFrame, first_col: int) -> DataFrame:
    """Explodes header and cells from ``first_col`` on into (col_name, cell_text) pairs."""
    pairs = F.arrays_zip(F.slice("header", F.lit(first_col), F.size("header")).alias("h"),
                         F.slice("cells", F.lit(first_col), F.size("cells")).alias("v"))
    return df.withColumn("__p", F.explode(pairs)).withColumn("col_name", F.col("__p.h")).withColumn(
        "cell_text", F.col("__p.v")).drop("__p")


def truck_counts(rows: DataFrame, kind: str) -> DataFrame:
    """Tidy truck counts per workbook, body type and fuel group.

    ``kind`` is 'Bestand' (stock at a month end) or 'Nyregistreringer' (a month
    of new registrations).  Body types overlap, so 'TOTAL' is its own type.
    """
    base = under(rows, TRUCKS)
    files = selected_files(base, "alle", kind)
    trucks = base.join(files, "path")
    data = trucks.filter((F.col("row_no") > 10) & cell(2).isNotNull() & (cell(2) != TOTAL_ROW))
    headers = header_rows(base.join(files.select("path"), "path", "left_semi"), row_no=10).withColumn(
        "header", F.transform("header", header_name))
    long = _wide_to_long(with_header(data, headers), 3).filter(F.col("col_name").isNotNull())
    return long.select(
        "path", "area", "date_from", "date_to", "weight_class",
        F.col("col_name").alias("body_type"),
        truck_fuel_group(cell(2)).alias("fuel_group"),
        F.coalesce(parse_int_text("cell_text", strip_dots=False), F.lit(0)).alias("count"))


def truck_stock_per_file(rows: DataFrame) -> DataFrame:
    """Truck stock counts per workbook path, before summing across workbooks."""
    counts = truck_counts(rows, "Bestand")
    return counts.groupBy("path", "area", F.col("date_from").alias("snapshot"), "weight_class", "body_type",
                          "fuel_group").agg(F.sum("count").alias("count"))


def truck_stock(rows: DataFrame) -> DataFrame:
    counts = truck_counts(rows, "Bestand")
    return counts.groupBy("area", F.col("date_from").alias("snapshot"), "weight_class", "body_type",
                          "fuel_group").agg(F.sum("count").alias("count"))


def truck_new(rows: DataFrame) -> DataFrame:
    counts = truck_counts(rows, "Nyregistreringer")
    return counts.groupBy("area", "date_from", "date_to", "weight_class", "body_type", "fuel_group").agg(
        F.sum("count").alias("count"))


def bus_stock(rows: DataFrame) -> DataFrame:
    """Tidy bus stock per area, snapshot, usage and fuel group.

    Subtotal rows (no usage) and each sheet's last row are dropped; the last
    row number comes from a per-sheet aggregate joined back, not a window,
    so a long sheet never sorts in one task.
    """
    buses = with_file_attributes(under(rows, BUSES), None, "Bestand ")
    last = buses.groupBy(F.col("path").alias("__lp"), F.col("sheet").alias("__ls")).agg(
        F.max("row_no").alias("__last"))
    data = buses.filter((F.col("row_no") > 10) & cell(2).isNotNull())
    data = data.join(last, (data["path"] == last["__lp"]) & (data["sheet"] == last["__ls"])).filter(
        F.col("row_no") != F.col("__last"))
    tidy = data.select("area", F.col("date_from").alias("snapshot"),
                       cell(2).alias("usage"), bus_fuel_group(cell(1)).alias("fuel_group"),
                       F.coalesce(parse_int_text(cell(3), strip_dots=False), F.lit(0)).alias("stock"))
    return tidy.groupBy("area", "snapshot", "usage", "fuel_group").agg(F.sum("stock").alias("stock"))


def bus_new(rows: DataFrame) -> DataFrame:
    """New buses per area, complete quarter, usage and fuel from each area's newest workbook."""
    buses = under(rows, BUSES)
    latest = latest_files_per_year(manifest(buses)).filter(F.col("kind") == "bus_new")
    newest = latest_rows(latest, "date_to", ["area"])
    files = newest.select(F.col("path").alias("__fp"), F.col("area").alias("__area"),
                          F.col("date_to").alias("__date_to"))
    picked = buses.join(files, buses["path"] == files["__fp"])
    data = picked.filter(
        (F.col("row_no") > 11) & cell(4).isNotNull() & (F.coalesce(cell(3), F.lit("")) != "Total"))
    long = _wide_to_long(with_header(data, header_rows(picked, row_no=11)), 1)
    long = long.withColumn("quarter", parse_quarter_header("col_name")).filter(
        F.col("quarter").isNotNull() & (F.col("quarter") <= last_complete_quarter(F.col("__date_to"))))
    tidy = long.select(F.col("__area").alias("area"), "quarter", cell(4).alias("usage"),
                       first_match_or_keep(cell(3), FUEL_MATCH).alias("fuel_raw"),
                       F.coalesce(parse_int_text("cell_text", strip_dots=False), F.lit(0)).alias("count"))
    return tidy.groupBy("area", "quarter", "usage", "fuel_raw").agg(F.sum("count").alias("count"))


def used_import_rows(rows: DataFrame) -> DataFrame:
    """Used-import rows after each file's detected header, one per file and row."""
    imports = under(rows, USED_IMPORTS)
    data = with_header(with_file_attributes(imports), header_rows(imports, first_filled_cell=2))
    share_text = F.regexp_replace(F.regexp_replace(cell(4), r"[%\s]", ""), ",", ".")
    return data.select(
        "path", "area", F.col("date_from").alias("date_start"), F.col("date_to").alias("date_end"),
        cell(2).alias("fuel_raw"), used_import_fuel_group(cell(2)).alias("fuel_group"),
        parse_int_text(cell(3)).alias("count"),
        F.when(share_text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), share_text.cast("double")).alias("share_pct"),
        F.length("file_name").alias("__name_len"))


def used_imports(rows: DataFrame) -> DataFrame:
    """Tidy used imports; a file copied under another name counts once.

    Per area, period and fuel the row of the file with the shortest name (then
    the smallest path) is kept, inside one partial-then-final aggregate.
    """
    r = used_import_rows(rows).filter(F.col("fuel_raw").isNotNull())
    pick = F.min(F.struct("__name_len", "path", "count", "share_pct", "fuel_group")).alias("w")
    return r.groupBy("area", "date_start", "date_end", "fuel_raw").agg(pick).select(
        "area", "date_start", "date_end", "fuel_raw", F.col("w.fuel_group").alias("fuel_group"),
        F.col("w.count").alias("count"), F.col("w.share_pct").alias("share_pct"))


def used_import_total_check(rows: DataFrame) -> DataFrame:
    """Files whose fuel rows do not add up to their reported total (or that report none)."""
    r = used_import_rows(rows).filter(F.col("fuel_raw").isNotNull())
    is_total = F.col("fuel_raw") == TOTAL_ROW
    per_file = r.groupBy("path").agg(
        F.sum(F.when(~is_total, F.col("count"))).alias("detail_sum"),
        F.max(F.when(is_total, F.col("count"))).alias("reported_total"),
        F.count_if(is_total).alias("__totals"))
    detail = F.coalesce(F.col("detail_sum"), F.lit(0)).cast("bigint")
    return per_file.filter((F.col("__totals") == 0) | ~F.col("reported_total").eqNullSafe(detail)).select(
        "path", detail.alias("detail_sum"), F.when(F.col("__totals") > 0, F.col("reported_total")).cast("bigint")
        .alias("reported_total"))


def charger_rows(rows: DataFrame) -> DataFrame:
    """Data rows (after the header in row 3) of both charge-point workbooks, parsed."""
    data = rows.filter(F.col("path").isin(CHARGER_MAIN, CHARGER_EXTRA) & (F.col("row_no") > 3))
    return data.select(
        "path", "sheet", "row_no",
        F.try_to_date(cell(1), "yyyy-MM-dd").alias("period"),
        cell(3).alias("power_range"),
        cell(5).alias("raw"),
        F.coalesce(parse_int_text(cell(5)), F.lit(0)).alias("outlets"),
        charger_class(cell(3)).alias("charging_class"),
        (F.col("path") == CHARGER_MAIN).alias("is_main"))


def charger_used_rows(rows: DataFrame, since: str = "2020-01-01") -> DataFrame:
    """Main-extract rows plus extra-extract rows newer than the main extract's newest month."""
    parsed = charger_rows(rows)
    main = parsed.filter("is_main")
    newest_main = main.select(F.max("period")).scalar()
    extra = parsed.filter(~F.col("is_main") & (F.col("period") > F.coalesce(newest_main, F.lit("0001-01-01").cast(
        "date"))))
    used = main.unionByName(extra)
    return used.filter(F.col("period") >= F.lit(since).cast("date"))


def charger_bad_values(rows: DataFrame) -> DataFrame:
    """Outlet cells that are present but not a whole number once trimmed and stripped of '.'."""
    parsed = charger_rows(rows)
    t = F.trim(F.col("raw"))
    return parsed.filter(F.col("raw").isNotNull() & (t != "") & parse_int_text("raw").isNull()).select(
        "path", "sheet", "row_no", "raw")


def charger_newest_month(rows: DataFrame) -> DataFrame:
    return charger_rows(rows).agg(F.max("period").alias("period"))
