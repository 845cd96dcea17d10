"""Column helpers: exact rounding, number text, names, dates and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockflow.functions import dates, numbers, text


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ratio_half_even_ties_and_signs(spark):
    rows = [(1, 8), (3, 8), (5, 8), (1, 3), (-1, 8), (0, 5), (5, 0), (None, 4), (1, -8), (2, 3)]
    got = one(spark, numbers.ratio_half_even("n", "d", 100, 1), "n long, d long", rows)
    # 12.5 -> 12.5, 37.5 -> 37.5, 62.5 -> 62.5 (one decimal keeps them); 33.33 -> 33.3
    assert got == [12.5, 37.5, 62.5, 33.3, -12.5, 0.0, None, None, -12.5, 66.7]
    ties = one(spark, numbers.ratio_half_even("n", "d", 100, 0), "n long, d long", [(1, 8), (3, 8), (5, 8), (7, 8)])
    assert ties == [12.0, 38.0, 62.0, 88.0]


def test_share_pct_unrounded_and_zero_whole(spark):
    got = one(spark, numbers.share_pct("p", "w", None), "p long, w long", [(1, 3), (2, 0)])
    assert abs(got[0] - 33.333333333) < 1e-6 and got[1] is None


def test_parse_int_text(spark):
    rows = [(" 1.234 ",), ("12",), ("-",), ("",), (None,), ("1,5",), (" 7",)]
    assert one(spark, numbers.parse_int_text("t"), "t string", rows) == [1234, 12, None, None, None, None, 7]


def test_parse_decimal_text_rounds_half_even(spark):
    rows = [("85.779",), ("79,994",), ("0.25",), ("0.35",), (None,), ("x",)]
    got = one(spark, F.bround(numbers.parse_decimal_text("t"), 1).cast("double"), "t string", rows)
    assert got == [85.8, 80.0, 0.2, 0.4, None, None]


def test_format_da(spark):
    rows = [(12345.0,), (-1204.0,), (56.25,), (56.35,), (0.0,)]
    assert one(spark, numbers.format_da("v", 0), "v double", rows[:2]) == ["12.345", "-1.204"]
    assert one(spark, numbers.format_da("v", 1), "v double", rows[2:]) == ["56,2", "56,4", "0,0"]


def test_header_name_and_display_label(spark):
    rows = [("Køleanlæg",), ("KVT 1 2018",), ("Nr.",), ("Sum af outlets",), ("Trækker",)]
    got = one(spark, text.header_name("t"), "t string", rows)
    assert got == ["KOELEANLAEG", "KVT_1_2018", "NR_", "SUM_AF_OUTLETS", "TRAEKKER"]
    back = one(spark, text.display_label(text.header_name("t")), "t string", [("Køleanlæg",), ("Trækker",)])
    assert back == ["Køleanlæg", "Trækker"]


def test_first_match_or_keep(spark):
    rows = [("PHEV, benzin/el",), ("El",), ("Diesel",), ("Hybrid (HEV), diesel/el",)]
    assert one(spark, text.first_match_or_keep("t", "PHEV|El"), "t string", rows) == [
        "PHEV", "El", "Diesel", "Hybrid (HEV), diesel/el"]


def test_dates_in_file_names(spark):
    rows = [("Nyregistreringer lette 01-01-2025 - 31-01-2025.xlsx",), ("Bestand 31.05.2024.xlsx",),
            ("Nyregistreringer, 01-01-2018- 30-06-2025.xlsx",), ("kommuner_ladeeffekt.xlsx",), ("Bestand 31-02-2024",)]
    first = one(spark, dates.first_name_date("t"), "t string", rows)
    second = one(spark, dates.second_name_date("t"), "t string", rows)
    assert first == [dt.date(2025, 1, 1), dt.date(2024, 5, 31), dt.date(2018, 1, 1), None, None]
    assert second == [dt.date(2025, 1, 31), None, dt.date(2025, 6, 30), None, None]


def test_last_complete_quarter(spark):
    rows = [(dt.date(2025, 6, 30),), (dt.date(2025, 5, 31),), (dt.date(2025, 1, 31),), (dt.date(2024, 12, 31),)]
    got = one(spark, dates.last_complete_quarter("d"), "d date", rows)
    assert got == [dt.date(2025, 4, 1), dt.date(2025, 1, 1), dt.date(2024, 10, 1), dt.date(2024, 10, 1)]


def test_month_codes_and_labels(spark):
    rows = [("2024M05",), ("2024m5",), ("2024M13",), ("2024M12",)]
    assert one(spark, dates.month_code_to_date("t"), "t string", rows) == [
        dt.date(2024, 5, 1), None, None, dt.date(2024, 12, 1)]
    labels = one(spark, dates.period_end_label("d"), "d date", [(dt.date(2025, 6, 1),), (dt.date(2024, 12, 1),)])
    assert labels == ["juni 2025", "2024"]
    assert one(spark, dates.quarter_label("d"), "d date", [(dt.date(2025, 4, 1),)]) == ["2. kvt 2025"]
    assert one(spark, dates.parse_quarter_header("t"), "t string", [("KVT 3 2019",), ("TOTAL",)]) == [
        dt.date(2019, 7, 1), None]


def test_number_and_trend_words(spark):
    assert one(spark, text.number_word("n"), "n int", [(0,), (2,), (12,), (13,)]) == ["nul", "to", "tolv", "13"]
    assert one(spark, text.trend_word("v"), "v double", [(1.0,), (-2.0,), (0.0,), (None,)]) == [
        "steg", "faldt", "uændret", None]
