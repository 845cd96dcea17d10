"""Climate projection datasets: emissions, projected fleet and the comparison with actual stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.combine import null_safe_join
from stockflow.plans import cars, trucks, vans
from stockflow.rules import ALL_FUELS, OTHER_FUELS
from stockflow.sources import forecast, workbooks
from stockflow.sources.tables import Landing
from stockflow.workspace import stage

UNDEFINED_MODE = r"defineret|definieret"


def stock_sales_by_fuel(family: DataFrame) -> DataFrame:
    newest = forecast.newest_vintage(family, ["bestand", "salg"])
    return forecast.vehicles_by_fuel(family, newest).select("dataset", "type", "drivmiddel", "aar", "vaerdi")


def emissions_by_mode(family: DataFrame) -> DataFrame:
    newest = forecast.newest_vintage(family, ["udledninger"])
    rows = family.filter((F.col("dataset") == "udledninger") & (F.col("vintage") == newest))
    rows = rows.filter((F.col("type") != "Total") & ~F.col("type").rlike(UNDEFINED_MODE))
    return rows.groupBy("sektor", "type", "aar").agg(F.sum("vaerdi").alias("tonnes"))


def emissions_sector_totals(family: DataFrame) -> DataFrame:
    newest = forecast.newest_vintage(family, ["udledninger"])
    rows = family.filter((F.col("dataset") == "udledninger") & (F.col("vintage") == newest)
                         & (F.col("type") == "Total"))
    return rows.groupBy("sektor", "aar").agg(F.sum("vaerdi").alias("tonnes"))


def display_divisor(peak: str) -> Column:
    """1, 1,000 or 1,000,000 and so on, by the number of digits of the largest value."""
    digits = F.length(F.floor(F.abs(F.col(peak))).cast("bigint").cast("string"))
    return F.pow(F.lit(10), F.floor((digits - 1) / 3) * 3).cast("bigint")


def display_unit(divisor: str) -> Column:
    return F.when(F.col(divisor) == 1000, F.lit("tus.")).when(F.col(divisor) == 1000000, F.lit("mio."))


#: Years that the chart of new cars shows.
SALES_CHART_YEARS = 6


def stacked_columns(sales: DataFrame, by_fuel: DataFrame, emissions: DataFrame) -> DataFrame:
    """The stacked columns of all charts: ``chart``, ``panel``, ``aar`` and the column's ``total``."""
    newest = sales.select(F.max("year")).scalar()
    shown = sales.filter((F.col("kind") == "latest") | (F.col("year") > newest - SALES_CHART_YEARS))

    def total(value: str) -> Column:
        return F.sum(F.coalesce(F.col(value).cast("double"), F.lit(0.0))).alias("total")

    cars_sold = shown.groupBy("kind", F.col("year").alias("aar")).agg(total("registrations")).select(
        F.lit("nysalg").alias("chart"), F.lit("Personbil").alias("panel"), "aar", "total")
    vehicles = by_fuel.filter(F.col("drivmiddel") != ALL_FUELS).groupBy(
        F.col("dataset").alias("chart"), F.col("type").alias("panel"), "aar").agg(total("vaerdi"))
    modes = emissions.groupBy(F.lit("udledninger").alias("chart"), F.col("sektor").alias("panel"), "aar").agg(total("tonnes"))
    return cars_sold.unionByName(vehicles).unionByName(modes)


def stack_peaks(columns: DataFrame) -> DataFrame:
    """The highest column of every panel, with the unit in which its axis is written; the earliest year on ties."""
    top = columns.groupBy("chart", "panel").agg(F.max(F.struct("total", (-F.col("aar")).alias("minus_year"))).alias("top"))
    top = top.select("chart", "panel", F.col("top.total").alias("peak"), (-F.col("top.minus_year")).alias("peak_year"))
    return top.withColumn("divisor", display_divisor("peak")).withColumn("unit", display_unit("divisor"))


def magnitude_scale(by_fuel: DataFrame) -> DataFrame:
    """Per dataset and type a display divisor of 1, 1,000 or 1,000,000 chosen from the largest value."""
    peaks = by_fuel.groupBy("dataset", "type").agg(F.max("vaerdi").alias("__m"))
    peaks = peaks.select("dataset", "type", display_divisor("__m").alias("divisor"))
    out = by_fuel.join(peaks, ["dataset", "type"])
    return out.select("dataset", "type", "drivmiddel", "aar", "divisor", display_unit("divisor").alias("unit"),
                      (F.col("vaerdi") / F.col("divisor")).alias("scaled"))


def vintage_revision(family: DataFrame) -> DataFrame:
    vehicles = family.filter(F.col("dataset").isin("bestand", "salg"))
    new = vehicles.select(F.max("vintage")).scalar()
    old = vehicles.filter(F.col("vintage") < new).select(F.max("vintage")).scalar()
    sums = forecast.vehicles_by_fuel(vehicles)
    keys = ["dataset", "type", "drivmiddel", "aar"]
    a = sums.filter(F.col("vintage") == new).select(*keys, F.col("vaerdi").alias("new_value"))
    b = sums.filter(F.col("vintage") == old).select(*keys, F.col("vaerdi").alias("old_value"))
    both = null_safe_join(a, b, keys, "full")
    revision = F.col("new_value") - F.col("old_value")
    return both.select(*keys, "new_value", "old_value", revision.alias("revision"),
                       F.when(F.col("old_value") != 0, revision * 100.0 / F.col("old_value")).alias("revision_pct"))


# Projection fuels folded into the actual series' "other fuels" group, per vehicle type.
CAR_PROJECTION_OTHER = ["Gas", "Oevrige"]
TRUCK_PROJECTION_OTHER = ["Benzin", "Plug-in-hybrid", "Oevrige"]


def stock_vs_projection(monthly: DataFrame, by_fuel: DataFrame, vehicle_type: str = "Personbiler",
                        other_fuels: list[str] | None = None) -> DataFrame:
    """Actual stock at last December and the newest month beside this and next year's projection.

    ``monthly`` holds (measure, period, fuel_group, value) rows; only 'stock'
    rows are used.  Projection fuels listed in ``other_fuels`` are summed into
    the other-fuels group; each side may lack groups the other has.
    """
    other_fuels = CAR_PROJECTION_OTHER if other_fuels is None else other_fuels
    stock = cars.stock_rows(monthly)
    newest = stock.select(F.max("period")).scalar()
    y = F.year(newest)
    actual = stock.groupBy("fuel_group").agg(
        F.sum(F.when(F.col("period") == F.make_date(y - 1, F.lit(12), F.lit(1)), F.col("value"))).alias(
            "december_level"),
        F.sum(F.when(F.col("period") == newest, F.col("value"))).alias("latest_level"))
    proj = by_fuel.filter((F.col("dataset") == "bestand") & (F.col("type") == vehicle_type)).withColumn(
        "fuel_group", F.when(F.col("drivmiddel").isin(other_fuels), F.lit(OTHER_FUELS)).otherwise(
            F.col("drivmiddel")))
    proj = proj.groupBy("fuel_group").agg(
        F.sum(F.when(F.col("aar") == y, F.col("vaerdi"))).alias("forecast_this"),
        F.sum(F.when(F.col("aar") == y + 1, F.col("vaerdi"))).alias("forecast_next"))
    both = null_safe_join(actual, proj, ["fuel_group"], "full")
    return both.select("fuel_group", F.col("december_level").cast("bigint").alias("december_level"),
                       F.col("latest_level").cast("bigint").alias("latest_level"), "forecast_this", "forecast_next",
                       (F.col("forecast_this") - F.col("latest_level")).alias("gap"))


# ---- queries over a data folder -------------------------------------------------------------

def _family(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.family_rows(Landing(spark, base_dir).forecast_rows)


def chart_stack_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest stacked total of every car-sales and projection chart, so that charts can share an axis."""
    land, family = Landing(spark, base_dir), _family(spark, base_dir)
    sales = cars.sales_year_plus_latest(stage(cars.fuel_monthly(land.cube_cells, land.cube_labels)))
    return stack_peaks(stacked_columns(sales, stock_sales_by_fuel(family), emissions_by_mode(family)))


def forecast_family_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The projection file family tagged with dataset and vintage, fuel names harmonised."""
    return _family(spark, base_dir)


def forecast_stock_sales_by_fuel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected stock and sales per vehicle type, fuel and year for the newest projection."""
    return stock_sales_by_fuel(_family(spark, base_dir))


def forecast_emissions_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected emissions per sector, mode and year, without total and undefined modes."""
    return emissions_by_mode(_family(spark, base_dir))


def forecast_emissions_sector_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected total emissions per sector and year from the stored sector totals."""
    return emissions_sector_totals(_family(spark, base_dir))


def forecast_magnitude_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected vehicle series scaled to thousands or millions for display."""
    return magnitude_scale(stock_sales_by_fuel(_family(spark, base_dir)))


def forecast_vintage_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the newest projection revised the previous one, per dataset, type, fuel and year."""
    return vintage_revision(_family(spark, base_dir))


def van_stock_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """National van stock per fuel group at last December and now, beside this and next year's projection."""
    land = Landing(spark, base_dir)
    stock = vans.national_stock(land.cube_cells, land.cube_labels).withColumn("measure", F.lit("stock"))
    return stock_vs_projection(stock, stock_sales_by_fuel(_family(spark, base_dir)), "Varebiler")


def truck_stock_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """National truck stock per fuel group at last December and now, beside this and next year's projection.

    The actual series is the spliced truck stock at month grain (the latest
    snapshot of each month), with all fuels summed as 'Drivmidler i alt'.
    """
    spliced = trucks.spliced_stock(workbooks.truck_stock(Landing(spark, base_dir).sheet_rows))
    stock = trucks.monthly_totals(spliced).withColumn("measure", F.lit("stock"))
    return stock_vs_projection(stock, stock_sales_by_fuel(_family(spark, base_dir)), "Lastbiler",
                               TRUCK_PROJECTION_OTHER)


def stock_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """National car stock per fuel group at last December and now, beside this and next year's projection."""
    return stock_vs_projection(cars.car_fuel_monthly(spark, base_dir), stock_sales_by_fuel(_family(spark, base_dir)))
