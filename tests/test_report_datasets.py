"""Truck and van report datasets, rail sheet blocks and published row order, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from stockflow.plans import cars, trucks
from stockflow.sources import rail

D = dt.date
STOCK = "area string, snapshot date, weight_class string, body_type string, fuel_group string, count bigint"
NEW = "area string, date_from date, date_to date, weight_class string, body_type string, fuel_group string, count bigint"


def test_truck_stock_by_class_and_body(spark):
    stock = spark.createDataFrame([
        ("1", D(2023, 12, 31), "alle", "TOTAL", "Diesel", 90), ("1", D(2023, 12, 31), "alle", "TANK", "Diesel", 9),
        ("1", D(2024, 11, 30), "lette", "TOTAL", "El", 99), ("1", D(2024, 12, 31), "lette", "TOTAL", "El", 1),
        ("2", D(2024, 12, 31), "lette", "TOTAL", "Diesel", 3), ("1", D(2024, 12, 31), "tunge", "TOTAL", "El", 5),
        ("1", D(2025, 2, 28), "tunge", "TOTAL", "El", 6), ("1", D(2025, 2, 28), "tunge", "TOTAL", None, 6),
        ("1", D(2025, 2, 28), "tunge", "TANK", "El", 1), ("1", D(2025, 2, 28), "lette", "TANK", "Diesel", 1),
        ("1", D(2025, 2, 28), "lette", "LAD", "Diesel", 7),
    ], STOCK)
    by_class = {(r.weight_class, r.snapshot, r.fuel_group): (r.stock, r.share)
                for r in trucks.stock_by_weight_class(stock).collect()}
    assert by_class == {
        ("lette", D(2024, 12, 31), "El"): (1, 25.0), ("lette", D(2024, 12, 31), "Diesel"): (3, 75.0),
        ("tunge", D(2024, 12, 31), "El"): (5, 100.0), ("tunge", D(2025, 2, 28), "El"): (6, 100.0)}
    by_body = {(r.body_type, r.snapshot, r.fuel_group): (r.stock, r.share)
               for r in trucks.stock_by_body_type(trucks.spliced_stock(stock)).collect()}
    assert by_body == {("TANK", D(2023, 12, 31), "Diesel"): (9, 100.0), ("TANK", D(2025, 2, 28), "El"): (1, 50.0),
                       ("TANK", D(2025, 2, 28), "Diesel"): (1, 50.0)}


def test_truck_sales_by_class_and_body(spark):
    new = spark.createDataFrame([
        ("1", D(2024, 9, 1), D(2024, 9, 30), "alle", "TANK", "Diesel", 4),
        ("1", D(2024, 11, 1), D(2024, 11, 30), "alle", "TANK", "Diesel", 50),
        ("1", D(2024, 11, 1), D(2024, 11, 30), "tunge", "TANK", "El", 4),
        ("1", D(2024, 11, 1), D(2024, 11, 30), "tunge", "TOTAL", "El", 6),
        ("1", D(2025, 1, 1), D(2025, 1, 31), "tunge", "TOTAL", "El", 1),
        ("1", D(2025, 1, 1), D(2025, 1, 31), "lette", "TOTAL", "Diesel", 2),
    ], NEW)
    by_class = {(r.weight_class, r.kind, r.year, r.fuel_group): (r.registrations, r.share)
                for r in trucks.sales_by_weight_class(new).collect()}
    assert by_class == {
        ("tunge", "year", 2024, "El"): (6, 100.0), ("tunge", "year", 2025, "El"): (1, 100.0),
        ("tunge", "latest", 2025, "El"): (1, 100.0), ("lette", "year", 2025, "Diesel"): (2, 100.0),
        ("lette", "latest", 2025, "Diesel"): (2, 100.0)}
    by_body = {(r.body_type, r.kind, r.year, r.fuel_group): (r.registrations, r.share)
               for r in trucks.sales_by_body_type(new).collect()}
    assert by_body == {("TANK", "year", 2024, "Diesel"): (4, 50.0), ("TANK", "year", 2024, "El"): (4, 50.0),
                       ("TANK", "latest", 2024, "El"): (4, 100.0)}


def test_seasonal_profile_of_a_national_stock(spark):
    stock = spark.createDataFrame([("stock", D(2023, 12, 1), "El", 10), ("stock", D(2024, 1, 1), "El", 13),
                                   ("stock", D(2024, 12, 1), "El", 20), ("stock", D(2025, 1, 1), "El", 25)],
                                  "measure string, period date, fuel_group string, value bigint")
    got = {(r.series, r.month): r.net_change for r in cars.seasonal_profile(stock).collect()}
    assert got[("current", 1)] == 5 and got[("previous", 1)] == 3 and got[("average", 1)] == 3


def test_rail_sheet_is_split_into_blocks(spark):
    cells = [["before any table"], ["Tabel 1"], [None, None], ["Title"], ["Bemærkninger"], [None, "jan", "feb"], ["Row", "1", "2"],
             ["Tabel 2"], [None, "no title text"], [None, "mar"], ["Other", "3"], ["Beregningsprincipper generelt:"],
             ["Tabel 3"], ["cut"], [None, "apr"], ["Cut", "4"]]
    rows = spark.createDataFrame([("Togkontoret/OP/a/b_marts_2024.xlsx", "S", i, c) for i, c in enumerate(cells, 1)],
                                 "path string, sheet string, row_no int, cells array<string>")
    got = rail.sheet_blocks(rows)
    found = got.collect()
    assert len(found) == 26
    assert {tuple(r)[2:] for r in found if r.value} == {
        (1, "Title", "Row", "jan", "1"), (1, "Title", "Row", "feb", "2"), (2, None, "Other", "mar", "3")}
