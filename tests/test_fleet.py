"""Datasets across vehicle types against plain recomputations from the ingested tables."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockflow.functions.dates import DANISH_MONTH_ABBR
from stockflow.plans import buses, climate, fleet, rail, trucks, vans, workbook_index
from stockflow.sources import cube
from tests.conftest import rows_of

CUTOVER = dt.date(2024, 10, 31)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def truck_stock(spark, folder):
    return trucks.truck_stock_ingest(spark, folder).collect()


def pct(part: int, whole: int) -> float | None:
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.1"), ROUND_HALF_EVEN)) if whole else None


def kept(r) -> bool:
    return r.weight_class in ("lette", "tunge") if r.snapshot >= CUTOVER else r.weight_class == "alle"


def test_headline_facts(spark, folder, truck_stock):
    got = {(r.report, r.segment, r.measure): r for r in fleet.fleet_headline_facts(spark, folder).collect()}
    for r in got.values():
        assert r.el_share == pct(r.electric, r.total) and r.fossil_share == pct(r.fossil, r.total)
    for segment, rows in (("alle", [r for r in truck_stock if kept(r)]), *(
            (c, [r for r in truck_stock if r.weight_class == c]) for c in ("lette", "tunge"))):
        rows = [r for r in rows if r.body_type == "TOTAL" and r.fuel_group]
        last = [r for r in rows if r.snapshot == max(x.snapshot for x in rows)]
        fact = got["Lastbil", segment, "stock_latest"]
        assert (fact.total, fact.electric) == (sum(r["count"] for r in last), sum(r["count"] for r in last if r.fuel_group == "El"))
    sales = vans.van_sales_by_usage(spark, folder).collect()
    for usage in {r.usage for r in sales}:
        year = max(r.year for r in sales if r.usage == usage and r.kind == "year")
        rows = [r for r in sales if (r.usage, r.kind, r.year) == (usage, "year", year)]
        fact = got["Varebiler", usage, "new_year"]
        assert (fact.label, fact.total) == (str(year), sum(r.registrations for r in rows))
        assert fact.fossil == sum(r.registrations for r in rows if r.fuel_group in ("Benzin", "Diesel"))
    bus = buses.bus_sales_year_plus_latest(spark, folder).filter("kind = 'latest'").collect()
    assert got["Bus", "alle", "new_latest"].total == sum(r.registrations for r in bus)


def test_stock_of_weight_classes_and_body_types(spark, folder, truck_stock):
    newest = max(r.snapshot for r in truck_stock if kept(r))
    want: Counter = Counter()
    for r in truck_stock:
        if r.fuel_group and (r.snapshot.month == 12 or r.snapshot == newest):
            if r.body_type == "TOTAL" and r.weight_class != "alle":
                want[r.weight_class, r.snapshot.year, r.snapshot.month == 12, r.fuel_group] += r["count"]
            if r.body_type != "TOTAL" and kept(r):
                want[r.body_type, r.snapshot.year, r.snapshot.month == 12, r.fuel_group] += r["count"]
    got = {}
    for df in (trucks.truck_weight_class_yearly(spark, folder), trucks.truck_body_type_yearly(spark, folder)):
        for r in df.filter("measure = 'stock'").collect():
            got[r[1], r.year, r.label == str(r.year), r.fuel_group] = r["count"]
    assert got == dict(want)


def test_exits_balance_stock_and_inflow(spark, folder):
    facts = {(r.vehicle, r.measure, r.area, r.period, r.fuel_group): r.value for r in fleet.fleet_monthly_facts(spark, folder).collect()}

    def total(measure, vehicle, area, group, test):
        return sum(v for (ve, m, a, p, g), v in facts.items() if (ve, m, a) == (vehicle, measure, area) and test(p) and group in (g, "I alt"))

    rows = {(r.vehicle, r.area, r.year, r.fuel_group): r for r in fleet.vehicle_exits_yearly(spark, folder).collect()}
    for (vehicle, area, year, group), r in rows.items():
        if area == "000" and vehicle in ("Lastbil", "Bus"):
            parts = [x for k, x in rows.items() if (k[0], k[2], k[3]) == (vehicle, year, group) and k[1] != "000"]
            assert r.exits == sum(x.exits for x in parts)
            continue
        opening, closing = (total("stock", vehicle, area, group, lambda p, y=y: p == dt.date(y, 12, 1)) for y in (year - 1, year))
        new, used = (total(m, vehicle, area, group, lambda p: p.year == year) for m in ("new", "used"))
        assert (r.opening, r.new_count, r.used_count or 0, r.closing, r.exits) == (
            opening, new, used, closing, opening + new + used - closing)
    both = {(ve, a, p.year) for ve, m, a, p, _ in facts if m == "stock" and p.month == 12}
    assert {k[:3] for k in rows} == {k for k in both if (k[0], k[1], k[2] - 1) in both and (k[1] != "000" or k[0] not in ("Lastbil", "Bus"))} | {
        (ve, "000", y) for ve, a, y, _ in rows if ve in ("Lastbil", "Bus")}


def test_published_lines_are_in_calendar_order(spark, folder, monkeypatch, tmp_path):
    monkeypatch.setattr(rail, "new_run_dir", lambda spark, name: f"{tmp_path}/{name}")
    months = {m: i for i, m in enumerate([*DANISH_MONTH_ABBR, "aar_til_dato"])}
    lines = rail.rail_published_series(spark, folder).collect()
    for file, series in (("Kundepunktlighed", rail._punct(spark, folder)), ("MDBF", rail._rel(spark, folder))):
        want = sorted((tuple(r) for r in series.collect()), key=lambda r: (*r[:4], months[r[4]]))
        got = [tuple(r)[2:] for r in sorted((r for r in lines if r.file == file), key=lambda r: r.line_no)]
        assert got == want and {r.line_no for r in lines if r.file == file} == set(range(1, len(want) + 1))
        written = [row for part in sorted(Path(f"{tmp_path}/rail_published_series/{file}").glob("part-*.csv"))
                   for row in csv.DictReader(part.open(encoding="utf-8"), delimiter=";")]
        assert [(r["operator"], r["type"], r["series"], int(r["aar"]), r["maaned"]) for r in written] == [r[:5] for r in want]


def test_delivery_gaps(spark, folder):
    files = [r for r in workbook_index.workbook_manifest(spark, folder).collect() if r.kind in workbook_index.MONTHLY_KINDS and r.date_to]
    delivered = {(r.kind, r.weight_class, r.area, r.date_to.year * 12 + r.date_to.month - 1) for r in files}
    want = []
    for kind, wc in {x[:2] for x in delivered}:
        months = {x[3] for x in delivered if x[:2] == (kind, wc)}
        expected = {x[2] for x in delivered if x[0] == kind}
        for m in range(min(months), max(months) + 1):
            there = {x[2] for x in delivered if (x[0], x[1], x[3]) == (kind, wc, m)}
            want += [(kind, wc, a, dt.date(m // 12, m % 12 + 1, 1), len(there), len(expected)) for a in expected - there]
    assert rows_of(workbook_index.workbook_delivery_gaps(spark, folder).collect()) == rows_of(want)


def test_no_column_is_higher_than_its_peak(spark):
    columns = spark.createDataFrame([("a", None, 2020, 5.0), ("a", None, 2021, 1500.0), ("a", None, 2019, 1500.0), ("a", "x", 2020, 2e6)],
                                    "chart string, panel string, aar int, total double")
    got = {(r.chart, r.panel): tuple(r)[2:] for r in climate.stack_peaks(columns).collect()}
    assert got == {("a", None): (1500.0, 2019, 1000, "tus."), ("a", "x"): (2e6, 2020, 1000000, "mio.")}


def test_chart_columns_stack_all_groups(spark, folder):
    peaks = {(r.chart, r.panel): r.peak for r in climate.chart_stack_peaks(spark, folder).collect()}
    by_fuel = climate.forecast_stock_sales_by_fuel(spark, folder).filter(F.col("drivmiddel") != "Drivmidler i alt").collect()
    sums: Counter = Counter()
    for r in by_fuel:
        sums[r.dataset, r.type, r.aar] += r.vaerdi or 0.0
    for chart, panel in {k[:2] for k in sums}:
        assert peaks[chart, panel] == pytest.approx(max(v for k, v in sums.items() if k[:2] == (chart, panel)))
