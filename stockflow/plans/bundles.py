"""Report bundles: every dataset of a report, written together under one folder.

Each report reduces its sources to a small period-grain table once, stages
it in the shared checkpoint folder and derives all its datasets from it, so
the landed tables are scanned once per source rather than once per dataset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans import buses, cars, charging, climate, rail, trucks, used_imports, vans
from stockflow.sinks.files import write_bundle, write_delimited
from stockflow.sources import forecast, workbooks
from stockflow.sources.tables import Landing
from stockflow.workspace import new_run_dir, stage

#: The order of months in published files.
calendar_order = rail.calendar_order


def cars_datasets(land: Landing) -> dict[str, DataFrame]:
    monthly = stage(cars.fuel_monthly(land.cube_cells, land.cube_labels))
    imports = stage(workbooks.used_imports(land.sheet_rows))
    family = stage(forecast.family_rows(land.forecast_rows))
    sales = cars.sales_year_plus_latest(monthly)
    used = used_imports.sales_year_plus_latest(imports)
    period_end = cars.stock_period_end(monthly)
    ytd = cars.ytd_by_class(monthly)
    net = cars.ev_net_additions(monthly)
    tracking = cars.curve_tracking(net)
    growth = cars.growth_between(monthly)
    return {
        "car_sales_year_plus_latest": sales,
        "used_import_sales": used,
        "car_new_plus_used": used_imports.new_plus_used(sales, used),
        "car_stock_ordered": cars.stock_ordered(period_end),
        "stock_ytd_change": ytd,
        "ev_net_additions_ma3": net,
        "ev_curve_tracking": tracking,
        "stock_change_seasonal_profile": cars.seasonal_profile(monthly),
        "car_months_below_prior_year": cars.months_below_prior_year(monthly),
        "record_month_per_fuel": cars.record_months(monthly),
        "stock_growth_between": growth,
        "stock_vs_forecast": climate.stock_vs_projection(monthly, climate.stock_sales_by_fuel(family)),
        "car_headline_facts": cars.headline_facts(sales, monthly, ytd, growth, tracking),
    }


def vans_datasets(land: Landing) -> dict[str, DataFrame]:
    flows = stage(vans.van_flows(land.cube_cells, land.cube_labels))
    stock = stage(vans.van_stock(land.cube_cells, land.cube_labels))
    national = stage(vans.national_stock(land.cube_cells, land.cube_labels).withColumn("measure", F.lit("stock")))
    family = forecast.family_rows(land.forecast_rows)
    return {
        "van_sales_by_usage": vans.sales_by_usage(flows),
        "van_stock_by_usage": vans.stock_by_usage(stock),
        "van_stock_ytd_change": vans.stock_ytd(land.cube_cells, land.cube_labels),
        "van_el_share_peak": vans.el_share_peak(flows),
        "light_truck_new_monthly": trucks.light_new_monthly(workbooks.truck_new(land.sheet_rows)),
        "van_forecast": climate.stock_sales_by_fuel(family).filter(F.col("type") == "Varebiler"),
        "van_stock_vs_forecast": climate.stock_vs_projection(
            national, climate.stock_sales_by_fuel(family), "Varebiler"),
        "van_stock_change_seasonal_profile": cars.seasonal_profile(national),
    }


def trucks_datasets(land: Landing) -> dict[str, DataFrame]:
    stock = stage(workbooks.truck_stock(land.sheet_rows))
    new = stage(workbooks.truck_new(land.sheet_rows))
    spliced = trucks.spliced_stock(stock)
    by_class = stock.filter(F.col("weight_class").isin("lette", "tunge") & (F.col("body_type") == "TOTAL")).groupBy(
        "weight_class", "snapshot", "fuel_group").agg(F.sum("count").alias("stock"))
    family = forecast.family_rows(land.forecast_rows)
    return {
        "truck_sales_year_plus_latest": trucks.sales_year_plus_latest(new),
        "truck_sales_by_weight_class": trucks.sales_by_weight_class(new),
        "truck_sales_by_body_type": trucks.sales_by_body_type(new),
        "truck_stock_yearly": trucks.yearly_stock(spliced),
        "truck_stock_yearly_by_weight_class": trucks.stock_by_weight_class(stock),
        "truck_stock_yearly_by_body_type": trucks.stock_by_body_type(spliced),
        "truck_stock_by_weight_class": by_class,
        "truck_ytd_change": trucks.ytd(spliced),
        "truck_change_since_previous": trucks.change_since_previous(spliced),
        "truck_body_stock_latest": trucks.body_stock_latest(spliced),
        "truck_forecast": climate.stock_sales_by_fuel(family).filter(F.col("type") == "Lastbiler"),
        "truck_stock_vs_forecast": climate.stock_vs_projection(
            trucks.monthly_totals(spliced).withColumn("measure", F.lit("stock")), climate.stock_sales_by_fuel(family),
            "Lastbiler", climate.TRUCK_PROJECTION_OTHER),
    }


def buses_datasets(land: Landing) -> dict[str, DataFrame]:
    stock = stage(workbooks.bus_stock(land.sheet_rows))
    new = stage(workbooks.bus_new(land.sheet_rows))
    return {
        "bus_stock_yearly": buses.stock_yearly(stock),
        "bus_stock_by_usage": buses.stock_by_usage(stock),
        "bus_sales_year_plus_latest": buses.sales_year_plus_latest(new),
        "bus_new_by_usage": buses.new_by_usage(new),
    }


def charging_datasets(land: Landing) -> dict[str, DataFrame]:
    monthly = stage(charging.outlets_monthly(land.sheet_rows))
    return {
        "charger_outlets_monthly": monthly,
        "charger_growth": charging.growth(monthly),
        "charger_share_year_ago": charging.share_year_ago(monthly),
        "charger_avg_monthly_gain": charging.avg_monthly_gain(monthly),
        "charger_class_pivot": charging.class_pivot(monthly),
        "charger_area_latest": charging.area_latest(land.sheet_rows),
        "cars_per_charge_point": charging.cars_per_outlet(
            charging.electric_cars(land.cube_cells, land.cube_labels), monthly),
    }


def climate_datasets(land: Landing) -> dict[str, DataFrame]:
    family = stage(forecast.family_rows(land.forecast_rows))
    by_fuel = climate.stock_sales_by_fuel(family)
    return {
        "forecast_emissions_by_mode": climate.emissions_by_mode(family),
        "forecast_emissions_sector_totals": climate.emissions_sector_totals(family),
        "forecast_stock_sales_by_fuel": by_fuel,
        "forecast_magnitude_scale": climate.magnitude_scale(by_fuel),
        "forecast_vintage_revision": climate.vintage_revision(family),
    }


def rail_datasets(land: Landing) -> dict[str, DataFrame]:
    punct = stage(rail.punctuality_series(land.sheet_rows, land.page_text))
    rel = stage(rail.reliability_series(land.sheet_rows, land.page_text))
    return {
        "rail_punctuality": punct,
        "rail_reliability": rel,
        "rail_target_breaches": rail.target_breaches(punct),
        "rail_year_overlay": rail.year_overlay(punct),
        "rail_same_month_history": rail.same_month_history(punct),
        "rail_compare_recent": rail.compare_recent(rel),
    }


REPORT_DATASETS: dict[str, Callable[[Landing], dict[str, DataFrame]]] = {
    "cars": cars_datasets,
    "vans": vans_datasets,
    "trucks": trucks_datasets,
    "buses": buses_datasets,
    "charging": charging_datasets,
    "climate": climate_datasets,
    "rail": rail_datasets,
}


def build_bundle(spark: SparkSession, base_dir: str, report: str, root: str) -> DataFrame:
    """Builds one report's datasets from the tables under ``base_dir`` and writes them under ``root``."""
    index = write_bundle(spark, REPORT_DATASETS[report](Landing(spark, base_dir)), root)
    if report == "rail":
        write_delimited(spark.read.parquet(f"{root}/rail_punctuality"), f"{root}/punctuality_csv", rail.published_order("tog_type"))
        write_delimited(spark.read.parquet(f"{root}/rail_reliability"), f"{root}/reliability_csv", rail.published_order("stock_type"))
    return index


def _bundle(spark: SparkSession, base_dir: str, report: str) -> DataFrame:
    return build_bundle(spark, base_dir, report, new_run_dir(spark, f"{report}_report_bundle"))


def cars_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset of the passenger-car report, written as one bundle; returns the bundle index."""
    return _bundle(spark, base_dir, "cars")


def vans_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset of the van report, written as one bundle; returns the bundle index."""
    return _bundle(spark, base_dir, "vans")


def trucks_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset of the truck report, written as one bundle; returns the bundle index."""
    return _bundle(spark, base_dir, "trucks")


def buses_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset of the bus report, written as one bundle; returns the bundle index."""
    return _bundle(spark, base_dir, "buses")


def charging_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset of the charging report, written as one bundle; returns the bundle index."""
    return _bundle(spark, base_dir, "charging")


def climate_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset of the climate projection report, written as one bundle; returns the bundle index."""
    return _bundle(spark, base_dir, "climate")


def rail_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rail report's datasets and published semicolon files, written as one bundle."""
    return _bundle(spark, base_dir, "rail")
