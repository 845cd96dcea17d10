"""Landed statistics-cube downloads: validation, quarantine and the current cell table.

A cube cell is (cube, area, vehicle_type, usage, owner, fuel, tid).  Later
downloads restate cells; the newest restatement (latest ``loaded_at``, ties
to the highest ``extract_id``) is the current value.  Rows are dealt out by
cell, not by area, before it is picked: a large area spreads over all tasks,
and a task's memory follows the size of a shuffle partition, not of a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.functions.dates import is_month_code, month_code_to_date
from stockflow.rules import cube_fuel_group

CELL_KEY = ["cube", "area", "vehicle_type", "usage", "owner", "fuel", "tid"]
SERIES_KEY = ["cube", "area", "vehicle_type", "usage", "owner", "fuel"]
CODE_DIMENSIONS = ["area", "vehicle_type", "usage", "owner", "fuel"]
CURRENT_COLUMNS = [*CELL_KEY, "period", "value", "extract_id", "loaded_at"]

BAD_TID = "bad_tid"
UNKNOWN_AREA = "unknown_area"


def codes_of(labels: DataFrame, dimension: str) -> DataFrame:
    """Distinct codes of one dimension in the code lists."""
    return labels.filter(F.col("dimension") == dimension).select("code").distinct()


def labels_of(labels: DataFrame, dimension: str, code: str = "code", label: str = "label") -> DataFrame:
    """(code, label) of one dimension, one row per code.

    The code lists hold one label per dimension and code (repeated rows are
    copies), so a distinct on the pair is enough and stays a hash aggregate.
    """
    return labels.filter(F.col("dimension") == dimension).select(
        F.col("code").alias(code), F.col("label").alias(label)).distinct()


def valid_rows(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows with a well-formed month code and an area code present in the code lists."""
    areas = codes_of(labels, "area")
    return cells.filter(is_month_code("tid")).join(areas, cells["area"] == areas["code"], "left_semi")


def rejected_rows(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Every invalid row, repeats kept, with its reason ('bad_tid' is checked first)."""
    areas = codes_of(labels, "area").withColumnRenamed("code", "__code")
    reason = F.when(~is_month_code("tid"), F.lit(BAD_TID)).when(F.col("__code").isNull(), F.lit(UNKNOWN_AREA))
    return (cells.join(areas, cells["area"] == areas["__code"], "left").withColumn("reason", reason)
            .filter("reason IS NOT NULL").select(*cells.columns, "reason"))


# Restatement order packed into one DECIMAL(38,0): loaded_at in microseconds since 1970
# (shifted to be non-negative) times 10^20, plus extract_id shifted by 2^63.  The
# microseconds are built from the timestamp's fields, so the order never depends on the
# session time zone.
_MICROS_SHIFT = 10 ** 17
_ID_SHIFT = Decimal(2 ** 63)
_ID_SPAN = Decimal(10 ** 20)


def restatement_order(loaded_at: str = "loaded_at", extract_id: str = "extract_id") -> Column:
    """Orders restatements by loaded_at, then extract_id, as one fixed-width number."""
    ts = F.col(loaded_at)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    fraction = (F.expr(f"extract(SECOND FROM {loaded_at})") * 1000000).cast("long")
    micros = (days * 86400000000 + F.hour(ts).cast("long") * 3600000000 + F.minute(ts).cast("long") * 60000000
              + fraction + F.lit(_MICROS_SHIFT))
    return (micros.cast("decimal(38,0)") * F.lit(_ID_SPAN) + F.col(extract_id).cast("decimal(38,0)")
            + F.lit(_ID_SHIFT)).cast("decimal(38,0)")


RESTATEMENT = ["loaded_at", "extract_id", "value"]


def _hashed(rows: DataFrame) -> DataFrame:
    """The cells' restatements, dealt out by a hash of the cell, however the rows were dealt out before."""
    return rows.select(F.xxhash64(*CELL_KEY).alias("cell_hash"), *CELL_KEY, *RESTATEMENT).repartition("cell_hash")


def _oldest_first(*order: str) -> WindowSpec:
    """The rows of each cell in order; the hash in front lets the sort compare numbers instead of codes."""
    return Window.partitionBy("cell_hash", *CELL_KEY).orderBy(*order)


def newest_per_cell(rows: DataFrame) -> DataFrame:
    """One row per cell: the newest restatement among ``rows`` (already valid).

    Rows are dealt out by cell and sorted, so a task holds one shuffle
    partition at most.  Nothing is picked per file before that: most cells of a
    file are different ones, and a large, well compressed file would put nearly
    all its rows in memory.
    """
    last = F.lead(F.lit(True)).over(_oldest_first(*RESTATEMENT)).isNull()
    return (_hashed(rows).withColumn("newest", last).filter("newest")
            .select(*CELL_KEY, month_code_to_date("tid").alias("period"), "value", "extract_id", "loaded_at"))


def current_cells(cells: DataFrame, labels: DataFrame, where: Column | None = None) -> DataFrame:
    """The current cube table: valid rows, newest restatement per cell.

    ``where`` is a predicate on cell columns; it is applied before the
    newest is picked, so it reaches the Parquet scan as a pushed filter.
    """
    if where is not None:
        cells = cells.filter(where)
    return newest_per_cell(valid_rows(cells, labels))


def histories(rows: DataFrame) -> DataFrame:
    """Every restatement of every cell beside its neighbours in the cell's history, oldest first.

    ``first`` and ``newest`` mark the ends, ``older`` is the value before it and
    ``later`` the next row's loaded_at.  Rows that repeat the one before them
    are kept and marked ``repeated``.
    """
    in_order = _oldest_first(*RESTATEMENT)
    repeats = [F.lag(c).over(in_order).eqNullSafe(F.col(c)) for c in RESTATEMENT]
    first, newest = F.lag(F.lit(True)).over(in_order).isNull(), F.lead(F.lit(True)).over(in_order).isNull()
    return _hashed(rows).select(
        "*", first.alias("first"), newest.alias("newest"), F.lag("value").over(in_order).alias("older"),
        F.lead("loaded_at").over(in_order).alias("later"), (~first & repeats[0] & repeats[1] & repeats[2]).alias("repeated"))


def newest_of(folded: DataFrame) -> DataFrame:
    """The current table from the cells' histories."""
    return folded.filter("newest").select(*CELL_KEY, month_code_to_date("tid").alias("period"), "value", "extract_id", "loaded_at")


def restatement_counts(folded: DataFrame) -> DataFrame:
    """Per download: the cells it delivered, restated, revised, and those that no later download restated."""
    counted, again = ~F.col("repeated"), ~F.col("repeated") & ~F.col("first")
    return folded.groupBy("extract_id").agg(
        F.count_if(counted).alias("cells"), F.count_if(again).alias("restated"),
        F.count_if(again & ~F.col("value").eqNullSafe(F.col("older"))).alias("revised"),
        F.count_if("newest").alias("in_snapshot"))


def versions(folded: DataFrame) -> DataFrame:
    """Every value a cell has had, with the time from which and to which it held."""
    by_time = _oldest_first("loaded_at")
    held = folded.filter(F.col("newest") | (F.col("later") != F.col("loaded_at")))
    first, same = F.lag(F.lit(True)).over(by_time).isNull(), F.lag("value").over(by_time).eqNullSafe(F.col("value"))
    changes = held.withColumn("begins", first | ~same).filter("begins")
    return changes.select(*CELL_KEY, F.row_number().over(by_time).alias("version"), month_code_to_date("tid").alias("period"),
                          "value", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"))


def slice_where(cube: str | Sequence[str] | None = None, area: str | None = None, vehicle_type: str | None = None,
                usage: str | None = None, owner: str | None = None) -> Column:
    """Predicate selecting a cube slice by codes."""
    cond = F.lit(True)
    if cube is not None:
        cond = cond & (F.col("cube").isin([cube] if isinstance(cube, str) else list(cube)))
    for name, val in (("area", area), ("vehicle_type", vehicle_type), ("usage", usage), ("owner", owner)):
        if val is not None:
            cond = cond & (F.col(name) == val)
    return cond


def with_fuel_group(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``fuel_label`` and the harmonised ``fuel_group`` of each cell's fuel code."""
    fuels = labels_of(labels, "fuel", "__fuel_code", "fuel_label")
    return (current.join(fuels, current["fuel"] == fuels["__fuel_code"], "left")
            .drop("__fuel_code")
            .withColumn("fuel_group", cube_fuel_group("fuel_label")))


def fuel_group_totals(current: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Values summed per ``by``, month and fuel group, a suppressed value counting 0."""
    return (with_fuel_group(current, labels)
            .groupBy(*by, "period", "fuel_group")
            .agg(F.sum(F.coalesce(F.col("value"), F.lit(0))).alias("value")))


def month_gaps(current: DataFrame) -> DataFrame:
    """Months missing strictly inside each series' first and last period.

    One aggregate per series gathers its months (at most one per calendar
    month of its span, however many downloads restated it) with map-side
    partial aggregation; the months of the span not gathered are the gaps.
    """
    per_series = current.groupBy(*SERIES_KEY).agg(
        F.collect_set("period").alias("__months"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"))
    span = F.sequence("first_period", "last_period", F.expr("interval 1 month"))
    return per_series.select(
        *SERIES_KEY, F.explode(F.array_except(span, F.col("__months"))).alias("missing_period"),
        "first_period", "last_period")


ALL_FUELS_CODE = "20000"


def total_mismatches(current: DataFrame) -> DataFrame:
    """Groups of cells whose stored fuel total is missing or is not the sum of its fuels.

    A group with a suppressed value can't be checked and is left out.
    """
    is_total = F.col("fuel") == ALL_FUELS_CODE
    groups = current.groupBy("cube", "area", "vehicle_type", "usage", "owner", "period").agg(
        F.max(F.when(is_total, F.col("value"))).alias("total"),
        F.coalesce(F.sum(F.when(~is_total, F.col("value"))), F.lit(0)).alias("detail_sum"),
        F.count_if(F.col("value").isNull()).alias("suppressed"))
    wrong = F.col("total").isNull() | (F.col("total") != F.col("detail_sum"))
    return groups.filter((F.col("suppressed") == 0) & wrong).drop("suppressed").withColumn("gap", F.col("total") - F.col("detail_sum"))


def unlabeled_codes(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Dimension codes of landed rows missing from the code lists, with row counts.

    Codes are counted first (a tiny aggregate), then matched to the code lists.
    """
    stacked = cells.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("code")) for d in CODE_DIMENSIONS
    ])).alias("s")).select("s.*").filter(F.col("code").isNotNull())
    counted = stacked.groupBy("dimension", "code").agg(F.count(F.lit(1)).alias("rows"))
    known = labels.select("dimension", "code").distinct()
    return counted.join(known, ["dimension", "code"], "left_anti").select("dimension", "code", "rows")
