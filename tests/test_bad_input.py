"""Inputs that a landed table should not hold but may: jobs go on and give a defined result."""

from __future__ import annotations

import os

from stockflow.functions.numbers import parse_decimal_text, parse_int_text
from stockflow.sources import rail


def test_numbers_too_long_to_hold_are_null(spark):
    df = spark.createDataFrame([("12345678901234567890",), ("1.204",), ("-",)], "t string")
    assert [r[0] for r in df.select(parse_int_text("t")).collect()] == [None, 1204, None]
    long = spark.createDataFrame([("9" * 40,), ("1,5",)], "t string").select(parse_decimal_text("t").cast("double"))
    assert [r[0] for r in long.collect()] == [None, 1.5]


def test_misnamed_rail_workbook_is_left_out(spark):
    # Made-up file names.
    paths = ["Togkontoret/DSB/2024/Kundepunktlighed_maj_2024.xlsx", "Togkontoret/DSB/2024/Kundepunktlighed_maj_2024 - Kopi.xlsx"]
    files = rail.workbook_files(spark.createDataFrame([(p,) for p in paths], "path string")).collect()
    assert [(f.operator, f.aar, f.file_month) for f in files] == [("DSB", 2024, 5)]
