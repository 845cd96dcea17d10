"""Workbook ingestion on small sheets built here, in the layouts the landed workbooks use."""

from __future__ import annotations

import datetime as dt

from stockflow.plans import buses, charging, trucks
from stockflow.sources import rail, workbooks

D = dt.date
SCHEMA = "path string, sheet string, row_no int, cells array<string>"


def sheet(path, rows, sheet_name="Ark1"):
    return [(path, sheet_name, i + 1, cells) for i, cells in enumerate(rows)]


def blank(n, width):
    return [[None] * width for _ in range(n)]


TRUCK_HEADER = ["Nr.", "Drivkraft", "Køleanlæg", "Kran", "Total"]


def truck_rows():
    pre = [["Bestand af lastbiler", None, None, None, None]] + blank(8, 5)
    a = sheet("Bilstatistik/Lastbil/00001/Bestand 31-12-2023.xlsx", pre + [
        TRUCK_HEADER,
        ["1", "Diesel", "3", "2", "5"],
        ["2", "Diesel (MHEV)", "1", None, "1"],
        ["3", "PHEV, diesel/el", "1", "x", "2"],
        ["4", "Benzin", None, "1", "1"],
        [None, "Total for rapport", "5", "3", "9"],
    ], "Rapport")
    b = sheet("Bilstatistik/Lastbil/00001/Bestand lette 31.10.2024.xlsx", pre + [
        TRUCK_HEADER, ["1", "El", "4", "0", "4"], [None, "Total for rapport", "4", "0", "4"]], "Rapport")
    c = sheet("Bilstatistik/Lastbil/00002/Bestand tunge 31-10-2024.xlsx", pre + [
        TRUCK_HEADER, ["1", "El", "1", "1", "2"], [None, "Total for rapport", "1", "1", "2"]], "Rapport")
    d = sheet("Bilstatistik/Lastbil/00002/Bestand 31-10-2024.xlsx", pre + [
        TRUCK_HEADER, ["1", "El", "50", "50", "50"]], "Rapport")
    return a + b + c + d


def test_truck_stock_ingest(spark):
    rows = spark.createDataFrame(truck_rows(), SCHEMA)
    got = {(r.area, r.snapshot, r.weight_class, r.body_type, r.fuel_group): r["count"]
           for r in workbooks.truck_stock(rows).collect()}
    assert got[("00001", D(2023, 12, 31), "alle", "KOELEANLAEG", "Diesel")] == 3
    assert got[("00001", D(2023, 12, 31), "alle", "TOTAL", None)] == 1
    assert got[("00001", D(2023, 12, 31), "alle", "KRAN", "Øvrige drivmidler")] == 1
    assert got[("00001", D(2024, 10, 31), "lette", "TOTAL", "El")] == 4
    assert ("00001", D(2023, 12, 31), "alle", "TOTAL", "Total for rapport") not in got
    assert {k[3] for k in got} == {"KOELEANLAEG", "KRAN", "TOTAL"}


def test_truck_splice_takes_classes_from_cutover(spark):
    spliced = trucks.spliced_stock(workbooks.truck_stock(spark.createDataFrame(truck_rows(), SCHEMA)))
    got = {(r.snapshot, r.body_type, r.fuel_group): r["count"] for r in spliced.collect()}
    assert got[(D(2024, 10, 31), "TOTAL", "El")] == 6
    body = {r.body_type: (r.display, r.stock) for r in trucks.body_stock_latest(spliced).collect()}
    assert body == {"KOELEANLAEG": ("Køleanlæg", 5), "KRAN": ("Kran", 1)}


def bus_rows():
    pre = [["Bestand af busser", None, None]] + blank(8, 3)
    return sheet("Bilstatistik/Bus/00001/Bestand 30-06-2025.xlsx", pre + [
        ["DRIVKRAFT", "ANVENDELSE", "BESTAND"],
        ["Diesel", None, "7"],
        ["Diesel", "Rutekørsel", "4"],
        ["Diesel", "Særlig anvendelse", "3"],
        ["Gas", "Rutekørsel", "2"],
        ["PHEV, diesel/el", "Rutekørsel", None],
        ["Brint", "Skolekørsel", "1"],
        ["I alt", "I alt", "10"],
    ])


def test_bus_stock_ingest_and_yearly(spark):
    stock = workbooks.bus_stock(spark.createDataFrame(bus_rows(), SCHEMA))
    got = {(r.usage, r.fuel_group): r.stock for r in stock.collect()}
    assert got == {("Rutekørsel", "Diesel"): 4, ("Særlig anvendelse", "Diesel"): 3,
                   ("Rutekørsel", "Øvrige drivmidler"): 2, ("Skolekørsel", "Øvrige drivmidler"): 1}
    yearly = {r.fuel_group: (r.label, r.stock) for r in buses.stock_yearly(stock).collect()}
    assert yearly == {"Diesel": ("juni 2025", 4), "Øvrige drivmidler": ("juni 2025", 3)}


def used_rows():
    head = [["Brugtvognsimport af personbiler", None, None, None], ["Periode", None, None, None]]
    body = [["Nr.", "Drivkraft", "Antal", "Andel"], ["1", "Benzin", "1.200", "60,0 %"],
            ["2", "Benzin (MHEV)", "300", "15,0 %"], ["3", "PHEV, benzin/el", "500", "25,0 %"],
            [None, "Total for rapport", "2.000", "100,0 %"]]
    name = "Bilstatistik/Brugtimport/00001/Brugtvognsimport 01-05-2025 - 31-05-2025"
    bad = [["Brugtvognsimport", None, None, None], ["Nr.", "Drivkraft", "Antal", "Andel"], ["1", "El", "5", "100 %"],
           [None, "Total for rapport", "6", "100 %"]]
    return (sheet(name + ".xlsx", head + body) + sheet(name + " - Kopi.xlsx", head[:1] + body)
            + sheet("Bilstatistik/Brugtimport/00002/Brugtvognsimport 01-05-2025 - 31-05-2025.xlsx", bad))


def test_used_imports_header_detection_and_copies(spark):
    rows = spark.createDataFrame(used_rows(), SCHEMA)
    got = {(r.area, r.fuel_raw): (r.fuel_group, r["count"], r.share_pct) for r in workbooks.used_imports(rows).collect()}
    assert got[("00001", "Benzin")] == ("Benzin", 1200, 60.0)
    assert got[("00001", "Benzin (MHEV)")] == ("Benzin", 300, 15.0)
    assert got[("00001", "PHEV, benzin/el")] == ("Plug-in-hybrid", 500, 25.0)
    assert got[("00001", "Total for rapport")] == ("Total", 2000, 100.0)
    assert len([k for k in got if k[0] == "00001"]) == 4
    check = workbooks.used_import_total_check(rows).collect()
    assert [(r.detail_sum, r.reported_total) for r in check] == [(5, 6)]


def charger_rows():
    head = [["Antal ladepunkter", None, None, None, None], [None] * 5,
            ["YEARMONTHSHORT", "REGION", "PWR RANGE", "ADGANG", "Sum af outlets"]]
    main = sheet("Ladeinfrastruktur/kommuner_ladeeffekt.xlsx", head + [
        ["2019-12-01", "R", "A 0-22kW", "Offentlig", "9"],
        ["2024-12-01", "R", "A 0-22kW", "Offentlig", " 1.005"],
        ["2024-12-01", "R", "C 50-99kW", "Offentlig", "-"],
        ["2025-01-01", "R", "E 150- kW", "Begrænset", "3"],
        ["2025-01-01", "R", "Z ukendt", "Offentlig", None],
    ], "00001 Nørby Kommune")
    extra = sheet("Ladeinfrastruktur/kommuner_ladeeffekt_prew.xlsx", head + [
        ["2025-01-01", "R", "A 0-22kW", "Offentlig", "500"],
        ["2025-02-01", "R", "A 0-22kW", "Offentlig", "7"],
        ["2025-02-01", "R", "B 23-49kW", "Offentlig", "2"],
    ], "00001")
    return main + extra


def test_charger_splice_classes_and_quarantine(spark):
    rows = spark.createDataFrame(charger_rows(), SCHEMA)
    monthly = {(r.period, r.charging_class): r.outlets for r in charging.outlets_monthly(rows).collect()}
    assert monthly == {(D(2024, 12, 1), "Normallader"): 1005, (D(2024, 12, 1), "Hurtiglader"): 0,
                       (D(2025, 1, 1), "Lynlader"): 3, (D(2025, 1, 1), "Uoplyst"): 0,
                       (D(2025, 2, 1), "Normallader"): 7, (D(2025, 2, 1), "Hurtiglader"): 2}
    bad = [(r.row_no, r.raw) for r in workbooks.charger_bad_values(rows).collect()]
    assert bad == [(6, "-")]
    area = {(r.area, r.charging_class): r.outlets for r in charging.area_latest(rows).collect()}
    assert area == {("00001", "Normallader"): 7, ("00001", "Hurtiglader"): 2}


def rail_rows():
    w = 14
    months = ["Pct.", "jan", "feb", "mar", "apr", "maj", "jun", "jul", "aug", "sep", "okt", "nov", "dec", "År til dato"]

    def line(label, *vals):
        cells = [label, *vals]
        return cells + [None] * (w - len(cells))

    return sheet("Togkontoret/OP1/2024/Kundepunktlighed_marts_2024.xlsx", [
        line("Kundepunktlighed"), line("Tabel 1"), line("Fjern- og regionaltog"), months,
        line("Kundepunktlighed (2:59)", "85.25", "90,35", "91.0"), line("Kontraktkrav 2024", "78", "78", None),
        line(None), line("Tabel 2"), line("S-tog"), months, line("Kundepunktlighed (2:59)", "80.0"),
        line("Bemærkninger"), line("Beregningsprincipper generelt:"), line("Tabel 3"), line("X"), months,
        line("Kundepunktlighed (2:59)", "1"),
    ], "Kundepunktlighed")


def test_rail_sheet_blocks(spark):
    blocks = rail.sheet_blocks(spark.createDataFrame(rail_rows(), SCHEMA)).collect()
    tables = {(r.table_no, r.title, r.row_label) for r in blocks}
    assert tables == {(1, "Fjern- og regionaltog", "Kundepunktlighed (2:59)"),
                      (1, "Fjern- og regionaltog", "Kontraktkrav 2024"), (2, "S-tog", "Kundepunktlighed (2:59)")}
    assert len(blocks) == 3 * 13
    first = {(r.col, r.value) for r in blocks if r.table_no == 1 and r.row_label.startswith("Kunde")}
    assert ("jan", "85.25") in first and ("feb", "90,35") in first and ("År til dato", None) in first
