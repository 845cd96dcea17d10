"""Cube validation, quarantine, newest restatement per cell, gaps and unlabeled codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockflow.sources import cube
from tests.conftest import rows_of

T = dt.datetime
CELLS = ("extract_id long, cube string, area string, vehicle_type string, usage string, owner string, "
         "fuel string, tid string, value long, loaded_at timestamp_ntz")
LABELS = "dimension string, code string, label string"


def labels(spark):
    return spark.createDataFrame([
        ("area", "000", "Hele landet"), ("area", "00001", "Nørby Kommune"),
        ("fuel", "20000", "Drivmidler i alt"), ("fuel", "20150", "El"), ("fuel", "20170", "Plug-in-hybrid benzin"),
        ("fuel", "20190", "Hybrid uden stik"), ("vehicle_type", "4110", "Personbiler i alt"),
        ("usage", "1000", "I alt"),
    ], LABELS)


def cells(spark):
    # Made-up downloads: a restated cell, a late older restatement, an exact copy, a tie on loaded_at,
    # a suppressed value, a malformed month code and an area code that lost its leading zeros.
    return spark.createDataFrame([
        (1, "BST10", "000", "4110", "1000", None, "20150", "2024M01", 10, T(2025, 1, 1)),
        (2, "BST10", "000", "4110", "1000", None, "20150", "2024M01", 12, T(2025, 2, 1)),
        (0, "BST10", "000", "4110", "1000", None, "20150", "2024M01", 99, T(2024, 12, 1)),
        (2, "BST10", "000", "4110", "1000", None, "20150", "2024M01", 12, T(2025, 2, 1)),
        (3, "BST10", "000", "4110", "1000", None, "20150", "2024M03", 20, T(2025, 2, 1)),
        (4, "BST10", "000", "4110", "1000", None, "20150", "2024M03", 21, T(2025, 2, 1)),
        (1, "BST10", "000", "4110", "1000", None, "20170", "2024M01", None, T(2025, 1, 1)),
        (1, "BST10", "000", "4110", "1000", None, "20150", "2024m2", 11, T(2025, 1, 1)),
        (1, "BST10", "1", "4110", "1000", None, "20150", "2024M01", 5, T(2025, 1, 1)),
        (1, "NYR11", "000", "4110", None, "1000", "20190", "2024M01", 7, T(2025, 1, 1)),
        (1, "NYR11", "000", "4110", None, "1000", "20999", "2024M01", 1, T(2025, 1, 1)),
    ], CELLS)


def test_current_cells_newest_restatement(spark):
    cur = cube.current_cells(cells(spark), labels(spark))
    got = {(r.fuel, r.tid, r.cube): (r.value, r.extract_id, r.loaded_at) for r in cur.collect()}
    assert got[("20150", "2024M01", "BST10")] == (12, 2, T(2025, 2, 1))
    assert got[("20150", "2024M03", "BST10")] == (21, 4, T(2025, 2, 1))
    assert got[("20170", "2024M01", "BST10")] == (None, 1, T(2025, 1, 1))
    assert len(got) == 5
    assert {r.period for r in cur.collect()} == {dt.date(2024, 1, 1), dt.date(2024, 3, 1)}


def test_current_cells_independent_of_order_and_split(spark):
    base = cells(spark)
    a = cube.current_cells(base, labels(spark))
    b = cube.current_cells(base.repartition(5).orderBy(F.rand(7)), labels(spark))
    assert rows_of(a.collect()) == rows_of(b.collect())
    twice = cube.newest_per_cell(cube.valid_rows(base.unionByName(base), labels(spark)))
    assert rows_of(twice.collect()) == rows_of(a.select(*twice.columns).collect())


def test_rejected_rows_reasons_and_repeats(spark):
    rej = cube.rejected_rows(cells(spark), labels(spark)).collect()
    assert sorted((r.area, r.tid, r.reason) for r in rej) == [("000", "2024m2", "bad_tid"),
                                                              ("1", "2024M01", "unknown_area")]
    doubled = cells(spark).unionByName(cells(spark))
    assert cube.rejected_rows(doubled, labels(spark)).count() == 4


def test_fuel_groups(spark):
    cur = cube.current_cells(cells(spark), labels(spark), F.col("cube") == "NYR11")
    groups = {r.fuel: r.fuel_group for r in cube.with_fuel_group(cur, labels(spark)).collect()}
    assert groups == {"20190": "Øvrige drivmidler", "20999": "Øvrige drivmidler"}
    cur = cube.current_cells(cells(spark), labels(spark), F.col("cube") == "BST10")
    groups = {r.fuel: r.fuel_group for r in cube.with_fuel_group(cur, labels(spark)).collect()}
    assert groups == {"20150": "El", "20170": "Plug-in-hybrid"}


def test_month_gaps(spark):
    cur = cube.current_cells(cells(spark), labels(spark))
    gaps = cube.month_gaps(cur).collect()
    assert [(r.fuel, r.missing_period) for r in gaps] == [("20150", dt.date(2024, 2, 1))]


def test_unlabeled_codes_count_rows(spark):
    got = {(r.dimension, r.code): r.rows for r in cube.unlabeled_codes(cells(spark), labels(spark)).collect()}
    assert got == {("area", "1"): 1, ("fuel", "20999"): 1, ("owner", "1000"): 2}


def test_restatement_order_ignores_session_time_zone(spark):
    # Made-up restatements on either side of a daylight-saving switch; 02:30 does not exist in Copenhagen.
    rows = spark.createDataFrame([
        (1, "BST10", "000", "4110", "1000", None, "20150", "2024M01", 1, T(2024, 3, 31, 3, 30)),
        (2, "BST10", "000", "4110", "1000", None, "20150", "2024M01", 2, T(2024, 3, 31, 2, 30)),
        (3, "BST10", "000", "4110", "1000", None, "20150", "2024M02", 3, T(2024, 10, 27, 2, 30, 0, 5)),
        (4, "BST10", "000", "4110", "1000", None, "20150", "2024M02", 4, T(2024, 10, 27, 2, 30)),
    ], CELLS)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
        local = sorted(tuple(r) for r in cube.current_cells(rows, labels(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(tuple(r) for r in cube.current_cells(rows, labels(spark)).collect())
    assert local == utc
    assert [(r[7], r[8], r[9]) for r in utc] == [(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 2, 1), 3, 3)]


def plain_histories(rows) -> dict:
    """Valid restatements per cell, each once, oldest first."""
    found: dict = {}
    for r in {tuple(r) for r in rows}:
        row = dict(zip(["extract_id", *cube.CELL_KEY, "value", "loaded_at"], r, strict=True))
        if row["area"] in ("000", "00001") and row["tid"][4:5] == "M" and len(row["tid"]) == 7:
            found.setdefault(tuple(row[c] for c in cube.CELL_KEY), []).append((row["loaded_at"], row["extract_id"], row["value"]))
    return {cell: sorted(h, key=lambda x: x[:2]) for cell, h in found.items()}


def random_cells(spark):
    """Made-up downloads that restate a few cells often, with repeated rows and suppressed values."""
    import random

    pick = random.Random(5)
    rows = {(e, a, f"2024M0{m}"): (e, "BST10", a, "4110", "1000", None, "20150", f"2024M0{m}", pick.choice([1, 2, None]),
                                   T(2025, 1 + e // 3, 1)) for e in range(20) for a in ("000", "00001", "7") for m in (1, 2, 3)
            if pick.random() < 0.6}
    return spark.createDataFrame([*rows.values(), *list(rows.values())[:15]], CELLS)


def test_restatement_counts_and_versions_equal_plain_histories(spark):
    rows = random_cells(spark)
    folded = cube.histories(cube.valid_rows(rows, labels(spark)))
    counts: dict = {}
    versions = set()
    for cell, history in plain_histories(rows.select("extract_id", *cube.CELL_KEY, "value", "loaded_at").collect()).items():
        for i, (_, extract, value) in enumerate(history):
            c = counts.setdefault(extract, [0, 0, 0, 0])
            c[0] += 1
            c[1] += i > 0
            c[2] += i > 0 and history[i - 1][2] != value
            c[3] += i == len(history) - 1
        held = [h for i, h in enumerate(history) if i + 1 == len(history) or history[i + 1][0] != h[0]]
        held = [h for i, h in enumerate(held) if not i or held[i - 1][2] != h[2]]
        for i, (at, _, value) in enumerate(held):
            versions.add((*cell, i + 1, value, at, held[i + 1][0] if i + 1 < len(held) else None))
    assert {r[0]: list(r[1:]) for r in cube.restatement_counts(folded).collect()} == counts
    got = cube.versions(folded).drop("period").collect()
    assert {tuple(r) for r in got} == versions and len(got) == len(versions)
    want = cube.current_cells(rows, labels(spark)).select(*cube.CURRENT_COLUMNS)
    assert rows_of(cube.newest_of(folded).select(*cube.CURRENT_COLUMNS).collect()) == rows_of(want.collect())


def test_no_cells_are_gathered_before_they_are_dealt_out(spark, capsys):
    cube.current_cells(random_cells(spark), labels(spark)).explain()
    plan = capsys.readouterr().out
    assert "cell_hash" in plan and "partial_max" not in plan


def test_total_mismatches_gather_no_cells_before_they_are_dealt_out(spark, capsys):
    cube.total_mismatches(cube.current_cells(random_cells(spark), labels(spark))).explain()
    assert "partial_max_by" not in capsys.readouterr().out


def test_histories_are_read_in_order_instead_of_gathered(spark, capsys):
    cube.versions(cube.histories(cube.valid_rows(random_cells(spark), labels(spark)))).explain()
    plan = capsys.readouterr().out
    assert "collect_set" not in plan and plan.count("hashpartitioning(cell_hash") == 1
