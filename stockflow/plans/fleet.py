"""Figures across vehicle types: headline numbers of the van, truck and bus reports, and a profile per area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.numbers import ratio_half_even, share_pct
from stockflow.plans import areas, buses, charging, trucks, vans
from stockflow.rules import ALL_FUELS, bus_fuel_group
from stockflow.sources import cube, workbooks
from stockflow.sources.tables import Landing
from stockflow.workspace import saved, stage

NEW_YEAR, NEW_LATEST, STOCK_LATEST = "new_year", "new_latest", "stock_latest"


def flows(rows: DataFrame, report: str, segment: Column) -> DataFrame:
    """Yearly and newest registrations of one report in the common form."""
    measure = F.when(F.col("kind") == "year", NEW_YEAR).otherwise(NEW_LATEST)
    return rows.select(F.lit(report).alias("report"), segment.alias("segment"), measure.alias("measure"), "label",
                       F.make_date("year", F.lit(1), F.lit(1)).alias("at"), "fuel_group", F.col("registrations").alias("n"))


def levels(rows: DataFrame, report: str, segment: Column) -> DataFrame:
    return rows.select(F.lit(report).alias("report"), segment.alias("segment"), F.lit(STOCK_LATEST).alias("measure"), "label",
                       F.col("snapshot").alias("at"), "fuel_group", F.col("stock").alias("n"))


def headline_facts(rows: DataFrame) -> DataFrame:
    """Total, electric and fossil vehicles of every segment and measure at its newest year or snapshot.

    All reports' figures go through one aggregate; a second one, over its few
    rows, picks the newest of each.
    """
    def part(*groups: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fuel_group").isin(*groups), F.col("n"))), F.lit(0))

    sums = rows.groupBy("report", "segment", "measure", "label", "at").agg(
        F.sum("n").alias("total"), part("El").alias("electric"), part("Benzin", "Diesel").alias("fossil"))
    newest = sums.groupBy("report", "segment", "measure").agg(
        F.max(F.struct("at", "label", "total", "electric", "fossil")).alias("x")).select("report", "segment", "measure", "x.*")
    return newest.select("report", "segment", "measure", "label", "total", "electric", "fossil",
                         share_pct("electric", "total").alias("el_share"), share_pct("fossil", "total").alias("fossil_share"))


def area_electric(stock: DataFrame, name: str) -> DataFrame:
    """Vehicles and electric vehicles per area at its newest snapshot."""
    newest = F.max("snapshot").over(Window.partitionBy("area"))
    rows = stock.withColumn("newest", newest).filter("snapshot = newest")
    return rows.groupBy("area").agg(
        F.sum("n").alias(name), F.coalesce(F.sum(F.when(F.col("fuel_group") == "El", F.col("n"))), F.lit(0)).alias(f"electric_{name}"))


def area_profile(sources: list[DataFrame], labels: DataFrame) -> DataFrame:
    """One row per local area in any source; each source has ``area`` and its own figures.

    The sources are stacked and meet in one aggregate by area, so an area that
    some of them lack keeps its row.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).filter(F.col("area") != areas.NATIONAL_AREA)
    columns = [c for c in stacked.columns if c != "area"]
    merged = stacked.groupBy("area").agg(*(F.max(c).alias(c) for c in columns))
    names = cube.labels_of(labels, "area", "area", "area_name")
    return merged.join(names, "area", "left").select(
        "area", "area_name", *columns, ratio_half_even("electric_cars", "outlets", scale=1, digits=2).alias("cars_per_outlet"))


FACT = ["vehicle", "measure", "area", "period", "fuel_group"]


def fact(rows: DataFrame, vehicle: str, measure: str, period: str, value: str) -> DataFrame:
    return rows.select(F.lit(vehicle).alias("vehicle"), F.lit(measure).alias("measure"), "area",
                       F.trunc(period, "month").alias("period"), "fuel_group", F.col(value).alias("value"))


def last_of_month(stock: DataFrame, by: list[str]) -> DataFrame:
    """Of several snapshots in a month the latest one."""
    last = F.max("snapshot").over(Window.partitionBy(*by, F.trunc("snapshot", "month")))
    return stock.withColumn("last", last).filter("snapshot = last")


def workbook_facts(rows: DataFrame) -> DataFrame:
    """Monthly figures of all vehicle workbooks per area, and for the whole country as the sum over all areas."""
    truck_stock = trucks.kept_at_cutover(workbooks.truck_stock(rows)).filter(F.col("body_type") == "TOTAL")
    truck_new = trucks.kept_at_cutover(workbooks.truck_new(rows).withColumn("period", F.trunc("date_from", "month")), "period",
                                       trucks.CLASS_SPLIT_FLOW).filter(F.col("body_type") == "TOTAL")
    imports = workbooks.used_imports(rows).filter(~F.col("fuel_group").eqNullSafe("Total"))
    bus_stock, bus_new = buses.not_special(workbooks.bus_stock(rows)), buses.not_special(workbooks.bus_new(rows))
    facts = [
        fact(last_of_month(truck_stock, ["area", "weight_class"]), "Lastbil", "stock", "snapshot", "count"),
        fact(truck_new, "Lastbil", "new", "period", "count"),
        fact(imports, "Personbil", "used", "date_start", "count"),
        fact(last_of_month(bus_stock, ["area"]), "Bus", "stock", "snapshot", "stock"),
        fact(bus_new.withColumn("fuel_group", bus_fuel_group("fuel_raw")), "Bus", "new", "quarter", "count"),
    ]
    both = F.explode(F.array("area", F.lit(areas.NATIONAL_AREA))).alias("area")
    stacked = reduce(DataFrame.unionByName, facts).select("vehicle", "measure", both, "period", "fuel_group", "value")
    return stacked.groupBy(*FACT).agg(F.sum(F.coalesce("value", F.lit(0))).alias("value"))


def cube_facts(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly stock and registrations of cars and vans per area."""
    stock = (F.col("cube") == "BST10") & F.col("vehicle_type").isin("4110", "4120") & (F.col("usage") == "1000")
    new = ((F.col("cube") == "NYR11") & (F.col("owner") == "1000")) | ((F.col("cube") == "NYR12") & (F.col("usage") == "1000"))
    is_van = (F.col("cube") == "NYR12") | ((F.col("cube") == "BST10") & (F.col("vehicle_type") == "4120"))
    current = cube.current_cells(cells, labels, stock | new).withColumns({
        "vehicle": F.when(is_van, "Varebil").otherwise("Personbil"),
        "measure": F.when(F.col("cube") == "BST10", "stock").otherwise("new")})
    totals = cube.fuel_group_totals(current, labels, by=["vehicle", "measure", "area"])
    return totals.filter(F.col("fuel_group") != ALL_FUELS).select(*FACT, "value")


def exits(facts: DataFrame) -> DataFrame:
    """Vehicles that left the fleet per year: what was there and came in, less what is there at the end.

    A December's stock closes its own year and opens the next.  Truck and bus
    workbooks can be missing, so the country sums the areas that have both ends.
    """
    from_workbooks = F.col("vehicle").isin("Lastbil", "Bus")
    year, december = F.year("period"), (F.col("measure") == "stock") & (F.month("period") == 12)
    roles = F.array_compact(F.array(
        F.when(december, F.struct(year.alias("year"), F.lit("closing").alias("role"))),
        F.when(december, F.struct((year + 1).alias("year"), F.lit("opening").alias("role"))),
        F.when(F.col("measure") != "stock", F.struct(year.alias("year"), F.col("measure").alias("role")))))
    rows = facts.filter(~(from_workbooks & (F.col("area") == areas.NATIONAL_AREA))).select(
        "vehicle", "area", "fuel_group", "value", F.inline(roles))
    names = {"opening": "opening", "new": "new_count", "used": "used_count", "closing": "closing"}
    sums = rows.groupBy("vehicle", "area", "year", "fuel_group").agg(
        *(F.sum(F.when(F.col("role") == role, F.col("value"))).alias(name) for role, name in names.items()))
    whole = Window.partitionBy("vehicle", "area", "year")
    sums = sums.withColumns({f"any_{n}": F.count(n).over(whole) > 0 for n in ("opening", "closing", "used_count")})
    sums = sums.filter("any_opening AND any_closing").withColumn(
        "used_count", F.when(F.col("any_used_count"), F.coalesce("used_count", F.lit(0))))
    area = F.when(from_workbooks, F.array("area", F.lit(areas.NATIONAL_AREA))).otherwise(F.array("area"))
    sums = sums.withColumn("area", F.explode(area)).withColumn("fuel_group", F.explode(F.array("fuel_group", F.lit("I alt"))))
    out = sums.groupBy("vehicle", "area", "year", "fuel_group").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("opening", "new_count")), F.sum("used_count").alias("used_count"),
        F.coalesce(F.sum("closing"), F.lit(0)).alias("closing"))
    left = F.col("opening") + F.col("new_count") + F.coalesce("used_count", F.lit(0)) - F.col("closing")
    return out.withColumn("exits", left).withColumn("exit_rate", share_pct("exits", "opening", None))


# ---- queries over a data folder -------------------------------------------------------------

def fleet_headline_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals with electric and fossil shares that open the van, truck and bus reports, by usage and weight class."""
    land = Landing(spark, base_dir)
    truck_new, truck_stock = stage(workbooks.truck_new(land.sheet_rows)), stage(workbooks.truck_stock(land.sheet_rows))
    bus_new, everything = stage(workbooks.bus_new(land.sheet_rows)), F.lit("alle")
    parts = [
        flows(vans.sales_by_usage(stage(vans.van_flows(land.cube_cells, land.cube_labels))), "Varebiler", F.col("usage")),
        levels(vans.stock_levels(vans.van_stock(land.cube_cells, land.cube_labels)), "Varebiler", F.col("usage")),
        flows(trucks.sales_year_plus_latest(truck_new), "Lastbil", everything),
        levels(trucks.yearly_stock(trucks.spliced_stock(truck_stock)), "Lastbil", everything),
        flows(trucks.sales_by_weight_class(truck_new), "Lastbil", F.col("weight_class")),
        levels(trucks.stock_by_weight_class(truck_stock), "Lastbil", F.col("weight_class")),
        flows(buses.sales_year_plus_latest(bus_new), "Bus", everything),
        levels(buses.stock_yearly(workbooks.bus_stock(land.sheet_rows)), "Bus", everything),
    ]
    return headline_facts(reduce(DataFrame.unionByName, parts))


def area_transition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every local area's cars, vans, trucks and buses with their electric part, and its charge-point outlets."""
    land = Landing(spark, base_dir)
    stock = stage(areas.vehicle_stock(land.cube_cells, land.cube_labels, ["4110", "4120"]))
    from_cube = [areas.ev_share_latest(stock.filter(F.col("vehicle_type") == code), land.cube_labels).select(
        "area", F.col("total").alias(name), F.col("electric").alias(f"electric_{name}"))
        for code, name in (("4110", "cars"), ("4120", "vans"))]
    kept = trucks.kept_at_cutover(workbooks.truck_stock(land.sheet_rows)).filter(F.col("body_type") == "TOTAL")
    by_area = buses.stock_by_area(workbooks.bus_stock(land.sheet_rows))
    outlets = charging.area_latest(land.sheet_rows).groupBy("area").agg(F.sum("outlets").alias("outlets"))
    return area_profile([
        *from_cube, area_electric(kept.withColumnRenamed("count", "n"), "trucks"),
        area_electric(by_area.withColumnRenamed("stock", "n"), "buses"), outlets], land.cube_labels)


def fleet_monthly_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All vehicle stock, new registrations and used imports per area, month and fuel group, written as one table."""
    land = Landing(spark, base_dir)
    facts = cube_facts(land.cube_cells, land.cube_labels).unionByName(workbook_facts(land.sheet_rows))
    return saved(facts, "fleet_monthly_facts")


def vehicle_exits_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many vehicles left the fleet each year, per vehicle type, area and fuel group."""
    return exits(fleet_monthly_facts(spark, base_dir))
