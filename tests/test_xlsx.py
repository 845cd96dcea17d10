"""Workbook decoding from .xlsx files written here with the standard library."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from stockflow.sources import xlsx
from stockflow.sources.xlsx import column_index, decode_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def tiny_workbook() -> bytes:
    """Two sheets: shared and inline strings, a number, a gap in the columns and a missing row."""
    path = os.path.join(tempfile.mkdtemp(), "t.xlsx")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Ark1" sheetId="1" r:id="rId1"/><sheet name="Æble" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                   "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Drivkraft</t></si>'
                   "<si><r><t>Køle</t></r><r><t>anlæg</t></r></si></sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="A3" t="inlineStr"><is><t>El</t></is></c><c r="B3"><v>12</v></c></row>'
                   "</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="B1" t="str"><v>x</v></c></row></sheetData></worksheet>')
    with open(path, "rb") as fh:
        return fh.read()


def test_column_index():
    assert [column_index(c) for c in ("A", "Z", "AA", "AZ")] == [1, 26, 27, 52]


def test_decode_workbook_rows():
    rows = list(decode_workbook(tiny_workbook()))
    assert rows == [("Ark1", 1, ["Drivkraft", None, "Køleanlæg"]),
                    ("Ark1", 2, [None, None, None]), ("Ark1", 3, ["El", "12", None]), ("Æble", 1, [None, "x"])]


def test_read_workbooks_in_parallel(spark):
    root = tempfile.mkdtemp(prefix="stockflow-xlsx-")
    data = tiny_workbook()
    for i in range(3):
        os.makedirs(f"{root}/a/{i}", exist_ok=True)
        with open(f"{root}/a/{i}/Bestand {i}.xlsx", "wb") as fh:
            fh.write(data)
    with open(f"{root}/a/notes.txt", "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, root)
    got = sorted((r.path, r.sheet, r.row_no) for r in df.collect())
    assert len(got) == 12 and got[0] == ("a/0/Bestand 0.xlsx", "Ark1", 1)


def test_many_workbooks_are_read_by_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(xlsx, "READERS", 3)
    monkeypatch.setattr(xlsx, "BATCH_ROWS", 5)
    for i in range(40):
        (tmp_path / f"{i}.xlsx").write_bytes(tiny_workbook())
    df = read_workbooks(spark, str(tmp_path))
    assert df.select(F.spark_partition_id()).distinct().count() <= 3
    assert df.distinct().count() == df.count() == 160
