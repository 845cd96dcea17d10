"""Passenger-car report datasets from the stock (BST10) and registration (NYR11) cubes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import decimal_year
from stockflow.functions.numbers import format_da, ratio_half_even
from stockflow.functions.text import number_word, trend_word
from stockflow.operators import metrics, timeseries
from stockflow.operators.reshape import level_rank
from stockflow.rules import ALL_FUELS, CAR_FUEL_ORDER, OTHER_FUELS, fuel_class
from stockflow.sources import cube
from stockflow.sources.tables import Landing
from stockflow.workspace import saved, stage

STOCK, NEW = "stock", "new"

# The report's fixed projection curve of monthly electric-car net additions:
# curve(t) = round(2467 x exp(0.1713 x (t - 2022))), defined January 2022 to December 2026.
CURVE_LEVEL = 2467.0
CURVE_RATE = 0.1713
CURVE_BASE_YEAR = 2022
CURVE_FIRST_YEAR, CURVE_LAST_YEAR = 2022, 2026
CURVE_TRACK_FROM = 2023


def car_slice() -> Column:
    """Car stock over all usages, and new cars over all owners."""
    stock = (F.col("cube") == "BST10") & (F.col("vehicle_type") == "4110") & (F.col("usage") == "1000")
    new = (F.col("cube") == "NYR11") & (F.col("owner") == "1000")
    return stock | new


def national_car_slice() -> Column:
    return (F.col("area") == "000") & car_slice()


def fuel_monthly(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly national car stock and new registrations per fuel group (measure, period, fuel_group, value)."""
    return fuel_monthly_from_current(cube.current_cells(cells, labels, national_car_slice()), labels)


def fuel_monthly_from_current(current: DataFrame, labels: DataFrame) -> DataFrame:
    """As :func:`fuel_monthly`, from an already reduced current cube table."""
    cur = current.filter(national_car_slice())
    cur = cur.withColumn("measure", F.when(F.col("cube") == "BST10", F.lit(STOCK)).otherwise(F.lit(NEW)))
    return cube.fuel_group_totals(cur, labels, by=["measure"]).select("measure", "period", "fuel_group", "value")


def sales_year_plus_latest(monthly: DataFrame) -> DataFrame:
    new = monthly.filter((F.col("measure") == NEW) & (F.col("fuel_group") != ALL_FUELS))
    return metrics.year_plus_latest(new, "period", "fuel_group", "value").select(
        "kind", "year", "label", "fuel_group", "registrations", "share")


def stock_rows(monthly: DataFrame) -> DataFrame:
    return monthly.filter(F.col("measure") == STOCK)


def stock_period_end(monthly: DataFrame) -> DataFrame:
    stock = stock_rows(monthly).filter(F.col("fuel_group") != ALL_FUELS)
    return metrics.period_end_levels(stock, "period", "fuel_group", "value").select(
        "year", "snapshot", "label", "fuel_group", "stock", "share")


def stock_ordered(period_end: DataFrame) -> DataFrame:
    """Positions rows by year, the declared fuel order (unknown groups last) and name.

    The input is one row per year and fuel group, so the single ordered
    window runs over a few hundred rows at most.
    """
    rank = level_rank("fuel_group", CAR_FUEL_ORDER)
    w = Window.orderBy(F.col("year").asc(), rank.asc_nulls_last(), F.col("fuel_group").asc_nulls_last())
    return period_end.select(F.row_number().over(w).alias("position"),
                             "year", "label", "fuel_group", "stock", "share")


def stock_by_class(monthly: DataFrame) -> DataFrame:
    rows = stock_rows(monthly).withColumn("fuel_class", fuel_class("fuel_group")).filter(
        F.col("fuel_class").isNotNull())
    return rows.groupBy("fuel_class", "period").agg(F.sum("value").alias("value"))


def ytd_by_class(monthly: DataFrame) -> DataFrame:
    return metrics.ytd_change(stock_by_class(monthly), "period", "fuel_class", "value", min_year=2020)


def ev_net_additions(monthly: DataFrame) -> DataFrame:
    el = stock_rows(monthly).filter(F.col("fuel_group") == "El").select("period", F.col("value").alias("stock"))
    el = el.withColumn("net", F.col("stock") - timeseries.calendar_lag("stock", "period", [], 1))
    total, n = timeseries.trailing_mean_all_present("net", "period", [], 3)
    ma3 = F.when(n == 3, ratio_half_even(total, F.lit(3), scale=1, digits=0).cast("bigint"))
    return el.select("period", "stock", "net", ma3.alias("ma3"))


def curve_value(t: Column) -> Column:
    return F.round(F.lit(CURVE_LEVEL) * F.exp(F.lit(CURVE_RATE) * (t - F.lit(CURVE_BASE_YEAR)))).cast("bigint")


def curve_tracking(net: DataFrame) -> DataFrame:
    t = decimal_year("period", 3)
    rows = net.filter(F.col("net").isNotNull()).select("period", t.alias("t"), F.col("net").alias("actual"), "ma3")
    rows = rows.filter((F.col("t") >= CURVE_TRACK_FROM) & (F.year("period") >= CURVE_FIRST_YEAR)
                       & (F.year("period") <= CURVE_LAST_YEAR))
    rows = rows.withColumn("curve", curve_value(F.col("t")))
    sums = rows.agg(F.sum("actual").alias("a"), F.sum("curve").alias("c"))
    gap = sums.select((F.col("a") / F.col("c").cast("double") - 1.0) * 100.0).scalar()
    return rows.select("period", "t", "actual", "curve", "ma3", gap.alias("gap_pct"))


def growth_curve_fit(net: DataFrame) -> DataFrame:
    """Least-squares fit of ln(net) = ln(a) + b (t - 2022) over months from 2022 with net > 0."""
    rows = net.filter((F.col("period") >= F.lit("2022-01-01").cast("date")) & (F.col("net") > 0))
    x = decimal_year("period") - F.lit(CURVE_BASE_YEAR)
    y = F.log(F.col("net").cast("double"))
    fit = rows.agg(F.regr_intercept(y, x).alias("i"), F.regr_slope(y, x).alias("b"), F.regr_r2(y, x).alias("r2"),
                   F.count(F.lit(1)).alias("months"))
    enough = F.col("months") >= 2
    return fit.select(F.when(enough, F.exp("i")).alias("a"), F.when(enough, F.col("b")).alias("b"),
                      F.col("months").cast("int").alias("months"), F.when(enough, F.col("r2")).alias("r2"))


def net_by_month(monthly: DataFrame) -> DataFrame:
    rows = stock_rows(monthly).filter(F.col("fuel_group") != OTHER_FUELS)
    return rows.withColumn("net", F.col("value") - timeseries.calendar_lag("value", "period", ["fuel_group"], 1))


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    nets = net_by_month(monthly).select("fuel_group", F.year("period").alias("y"), F.month("period").alias("month"),
                                        "net")
    top = nets.select(F.max("y")).scalar()
    current = nets.filter(F.col("y") == top).select(
        "fuel_group", "month", F.lit("current").alias("series"), top.cast("string").alias("label"),
        F.col("net").alias("net_change"))
    previous = nets.filter(F.col("y") == top - 1).select(
        "fuel_group", "month", F.lit("previous").alias("series"), (top - 1).cast("string").alias("label"),
        F.col("net").alias("net_change"))
    window = nets.filter((F.col("y") >= top - 5) & (F.col("y") <= top - 1)).groupBy("fuel_group", "month").agg(
        F.count(F.lit(1)).alias("k"), F.count("net").alias("nn"), F.sum("net").alias("s"))
    spine = nets.select("fuel_group").distinct().select(
        "fuel_group", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    avg = spine.join(window, ["fuel_group", "month"], "left").select(
        "fuel_group", "month", F.lit("average").alias("series"),
        F.format_string("%d-%d (gennemsnit)", top - 5, top - 1).alias("label"),
        F.when((F.col("k") > 0) & (F.col("nn") == F.col("k")),
               ratio_half_even(F.col("s"), F.col("k"), scale=1, digits=0).cast("bigint")).alias("net_change"))
    return current.unionByName(previous).unionByName(avg).select(
        "fuel_group", F.col("month").cast("int").alias("month"), "series", "label", "net_change")


def months_below_prior_year(monthly: DataFrame) -> DataFrame:
    nets = net_by_month(monthly).select("fuel_group", F.year("period").alias("y"), F.month("period").alias("m"),
                                        "net")
    top = nets.select(F.max("y")).scalar()
    cur = nets.filter(F.col("y") == top)
    prev = nets.filter(F.col("y") == top - 1).select(F.col("fuel_group").alias("g"), F.col("m").alias("pm"),
                                                     F.col("net").alias("prev_net"))
    joined = cur.join(prev, (cur["fuel_group"] == prev["g"]) & (cur["m"] == prev["pm"]), "left")
    counted = joined.groupBy("fuel_group").agg(
        F.count_if(F.col("net") < F.col("prev_net")).cast("int").alias("months_below"))
    return counted.select("fuel_group", "months_below", number_word("months_below").alias("months_below_word"))


def record_months(monthly: DataFrame) -> DataFrame:
    new = monthly.filter(F.col("measure") == NEW)
    hi = timeseries.extreme_rows(new, "value", "period", ["fuel_group"], "max").withColumn("extreme", F.lit("max"))
    lo = timeseries.extreme_rows(new, "value", "period", ["fuel_group"], "min").withColumn("extreme", F.lit("min"))
    return hi.unionByName(lo).select("fuel_group", "extreme", "period", F.col("value").alias("registrations"))


def growth_between(monthly: DataFrame, base_year: int = 2019) -> DataFrame:
    stock = stock_rows(monthly).filter(F.col("fuel_group") != ALL_FUELS)
    base = stock.filter(F.year("period") == base_year).select(F.max("period")).scalar()
    end = stock.select(F.max("period")).scalar()
    b = stock.filter(F.col("period") == base).select("fuel_group", F.col("value").alias("base_value"))
    e = stock.filter(F.col("period") == end).select("fuel_group", F.col("value").alias("end_value"))
    per_group = b.join(e, "fuel_group")
    total = stock.agg(F.sum(F.when(F.col("period") == base, F.col("value"))).alias("base_value"),
                      F.sum(F.when(F.col("period") == end, F.col("value"))).alias("end_value")).select(
        F.lit("I alt").alias("fuel_group"), "base_value", "end_value")
    both = per_group.unionByName(total).filter(F.col("base_value").isNotNull() & F.col("end_value").isNotNull())
    change = F.col("end_value") - F.col("base_value")
    return both.select("fuel_group", base.alias("base_period"), end.alias("end_period"), "base_value", "end_value",
                       change.alias("change"), ratio_half_even(change, F.col("base_value"), 100, 2).alias("change_pct"))


def slice_labeled(cells: DataFrame, labels: DataFrame) -> DataFrame:
    cur = cube.current_cells(cells, labels, cube.slice_where("BST10", "000", "4110", "1000"))
    fuels = cube.labels_of(labels, "fuel", "__code", "fuel")
    return cur.join(fuels, cur["fuel"] == fuels["__code"], "left").select(
        "period", cur["fuel"].alias("fuel_code"), fuels["fuel"].alias("fuel"), "value")


def headline_facts(sales: DataFrame, monthly: DataFrame, ytd: DataFrame, growth: DataFrame,
                   tracking: DataFrame) -> DataFrame:
    """Named headline numbers as one long table with Danish text and trend words."""
    top_year = sales.filter(F.col("kind") == "year").select(F.max("year")).scalar()
    stock = stock_rows(monthly)
    newest = stock.select(F.max("period")).scalar()
    ytd_year = ytd.select(F.max("year")).scalar()

    def pick(df: DataFrame, name: str, cond: Column, value: str) -> DataFrame:
        return df.agg(F.max(F.when(cond, F.col(value))).cast("double").alias("value")).select(
            F.lit(name).alias("metric"), "value")

    parts = [
        pick(sales, "el_share_new_latest", (F.col("kind") == "latest") & (F.col("fuel_group") == "El"), "share"),
        pick(sales, "el_share_new_year", (F.col("kind") == "year") & (F.col("year") == top_year)
             & (F.col("fuel_group") == "El"), "share"),
        pick(sales, "el_new_year", (F.col("kind") == "year") & (F.col("year") == top_year)
             & (F.col("fuel_group") == "El"), "registrations"),
        pick(stock, "el_stock_latest", (F.col("period") == newest) & (F.col("fuel_group") == "El"), "value"),
        pick(ytd, "el_stock_ytd_change", (F.col("year") == ytd_year) & (F.col("fuel_class") == "El"), "change"),
        pick(growth, "stock_growth_pct", F.col("fuel_group") == "I alt", "change_pct"),
        pick(tracking, "curve_gap_pct", F.lit(True), "gap_pct"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = ["el_new_year", "el_stock_latest", "el_stock_ytd_change"]
    changes = ["el_stock_ytd_change", "stock_growth_pct"]
    text = F.when(F.col("metric").isin(counts), format_da("value", 0)).otherwise(format_da("value", 1))
    trend = F.when(F.col("metric").isin(changes), trend_word("value"))
    return out.select("metric", "value", text.alias("value_text"), trend.alias("trend"))


# ---- queries over a data folder -------------------------------------------------------------

def _monthly(spark: SparkSession, base_dir: str, staged: bool = True) -> DataFrame:
    """The national monthly table; staged when several parts of a dataset read it."""
    land = Landing(spark, base_dir)
    monthly = fuel_monthly(land.cube_cells, land.cube_labels)
    return stage(monthly) if staged else monthly


def car_fuel_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly national car stock and new registrations by harmonised fuel group."""
    return _monthly(spark, base_dir, staged=False)


def car_sales_year_plus_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly new cars per fuel group plus the newest month, with fuel shares, written into a car report bundle."""
    return saved(sales_year_plus_latest(_monthly(spark, base_dir)), "cars_report_bundle", "car_sales_year_plus_latest")


def car_stock_period_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car stock per fuel group at each year's last month in the data, with shares."""
    return stock_period_end(_monthly(spark, base_dir))


def car_stock_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly car stock rows positioned by year and the declared fuel order."""
    return stock_ordered(stock_period_end(_monthly(spark, base_dir)))


def stock_ytd_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in car stock per fuel class from the previous December to the newest data month, per year."""
    return ytd_by_class(_monthly(spark, base_dir))


def ev_net_additions_ma3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net additions of electric cars to the stock and their trailing three-month mean."""
    return ev_net_additions(_monthly(spark, base_dir))


def ev_curve_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Electric-car net additions against the fixed projection curve, with the overall gap since 2023."""
    return curve_tracking(ev_net_additions(_monthly(spark, base_dir)))


def ev_growth_curve_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponential growth curve fitted to electric-car net additions since 2022."""
    return growth_curve_fit(ev_net_additions(_monthly(spark, base_dir)))


def stock_change_seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net stock change per calendar month: this year, last year and the five-year average."""
    return seasonal_profile(_monthly(spark, base_dir))


def car_months_below_prior_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months of the newest year whose net stock change fell below the same month a year before."""
    return months_below_prior_year(_monthly(spark, base_dir))


def record_month_per_fuel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month with the most and the fewest new cars per fuel group."""
    return record_months(_monthly(spark, base_dir))


def stock_growth_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car stock growth per fuel group and overall from the end of 2019 to the newest month."""
    return growth_between(_monthly(spark, base_dir))


def cube_slice_labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    """National car stock over all usages with fuel codes replaced by labels."""
    land = Landing(spark, base_dir)
    return slice_labeled(land.cube_cells, land.cube_labels)


def car_headline_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The car report's headline numbers with Danish number text and trend words."""
    monthly = _monthly(spark, base_dir)
    return headline_facts(sales_year_plus_latest(monthly), monthly, ytd_by_class(monthly), growth_between(monthly),
                          curve_tracking(ev_net_additions(monthly)))
