"""Refresh decisions and run log; rail report text, links and target breaches on hand-made rows."""

from __future__ import annotations

import datetime as dt

from stockflow.plans import rail as rail_plans
from stockflow.sources import rail

T = dt.datetime
LOG = "aarmd string, type string, koersels_dato timestamp_ntz"


def pages(spark):
    # Made-up report text in the layout of the monthly operator reports.
    p1 = ("Trafikrapport marts 2025\nOperatør X side 1\n"
          "F&R KUNDEPUNKTLIGHED 90,5 % 90,2 % 78,0 % CVR 1\nS-TOG KUNDEPUNKTLIGHED 88,7 % 82,7 % 79,0 % CVR 2\n"
          "Kundepunktlig-\nhed opgøres ved ankomst\nNYT KUNDEPUNKTLIGHED 1,0 % 2,0 % 3,0 % CVR 3")
    p8 = ("Trafikrapport marts 2025\nOperatør X side 8\nMateriel MDBF\nSeneste 12 mdr. km mål\n"
          "MX1 49.742 48.250 40.000 2,7\nDD- 25.566 24.799 40.000 2,4\nkort linje\nS-tog 1 2.000 3 4\n"
          "IC1- 5 6.000 7 8\nA 1 2 3\nB 1 2 3\nC 1 2 3\nD 1 9.999 3")
    return spark.createDataFrame([("rapporter/OP1/trafikrapport_marts_2025.pdf", 1, p1),
                                  ("rapporter/OP1/trafikrapport_marts_2025.pdf", 8, p8),
                                  ("andet/OP1/x.pdf", 1, p1)], "path string, page int, text string")


def test_report_lines(spark):
    punct = {r.train: (r.tog_type, r.month_pct, r.ytd_pct, r.target_pct, r.aar, r.month)
             for r in rail.punctuality_lines(pages(spark)).collect()}
    assert punct == {"F&R": ("Fjern- og regionaltog", 90.5, 90.2, 78.0, 2025, 3),
                     "S-TOG": ("S-tog", 88.7, 82.7, 79.0, 2025, 3), "NYT": ("NYT", 1.0, 2.0, 3.0, 2025, 3)}
    rel = {r.stock_type: r.km for r in rail.reliability_lines(pages(spark)).collect()}
    assert rel == {"MX1": 48250, "Dobbeltdækkere": 24799, "SA/SE": 2000, "IC1-vogne": 6000, "A": 2, "B": 2, "C": 2}


def test_pdf_links(spark):
    # Made-up web pages with absolute, relative, repeated, upper-case and query-string links.
    html = ('<a href="/f/a.pdf">A</a> <a class="x" href=\'https://h.test/f/b.pdf\'>B</a> <a name="c.pdf">C</a>'
            '<a href="/f/c.PDF">c</a><a href="/f/d.pdf?x=1">d</a><a href="/f/a.pdf">again</a>')
    df = spark.createDataFrame([("https://h.test/p1/", html), ("https://h.test/p2/", '<a href="/f/a.pdf">a</a>')],
                               "url string, html string")
    got = {r.url: (r.file_name, r.pages) for r in rail.pdf_links(df).collect()}
    assert got == {"https://h.test/f/a.pdf": ("a.pdf", 2), "https://h.test/f/b.pdf": ("b.pdf", 1)}


def test_target_breaches_counts_unknown_targets(spark):
    rows = [("OP", "S-tog", "actual", 2025, "jan", 74.0), ("OP", "S-tog", "target", 2025, "jan", 78.0),
            ("OP", "S-tog", "actual", 2025, "feb", 78.0), ("OP", "S-tog", "target", 2025, "feb", 78.0),
            ("OP", "S-tog", "actual", 2025, "mar", 80.1), ("OP", "S-tog", "target", 2025, "mar", None),
            ("OP", "S-tog", "actual", 2025, "aar_til_dato", 77.0)]
    df = spark.createDataFrame(rows, "operator string, tog_type string, series string, aar int, maaned string, "
                                     "pct double")
    got = rail_plans.target_breaches(df).collect()
    assert [(r.window, r.breaches, r.unknown, r.mean_target) for r in got] == [("last12", 1, 1, 78.0)]
    assert abs(got[0].mean_actual - (74.0 + 78.0 + 80.1) / 3) < 1e-9
