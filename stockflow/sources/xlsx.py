"""Spreadsheet workbooks (.xlsx) decoded in parallel into sheet rows.

Files are listed and read by Spark's ``binaryFile`` source, so each task
decodes whole files (a workbook cannot be split) and many files decode in
parallel.  Decoding runs in ``mapInArrow``: per file, the shared-string
table, sheet names and each sheet's cells are read with ``zipfile`` and
``xml.etree``; the output is one row per sheet row, ``cells`` padded to the
sheet's width, blank cells NULL and missing rows filled as blank rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockflow.workspace import ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHEET_ROWS_SCHEMA = "path string, sheet string, row_no int, cells array<string>"
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()),
                          ("cells", pa.list_(pa.string()))])
#: Tasks that read workbooks, at most.  Spark takes a few small files per task, and every task reports to its driver.
READERS = 1000
#: Sheet rows after which a task hands on what it has decoded.
BATCH_ROWS = 10_000
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """Spreadsheet column letters to a 1-based index: A is 1, Z 26, AA 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.iter(f"{MAIN_NS}si")]


def _sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for sheet in book.iter(f"{MAIN_NS}sheet"):
        t = target[sheet.get(f"{DOC_REL_NS}id")].lstrip("/")
        out.append((sheet.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Yields (sheet, row_no, cells) for every row of every sheet of one workbook."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    for name, part in _sheet_targets(zf):
        rows: dict[int, dict[int, str | None]] = {}
        width = 0
        root = ElementTree.fromstring(zf.read(part))
        for row in root.iter(f"{MAIN_NS}row"):
            r = int(row.get("r"))
            cells = rows.setdefault(r, {})
            for c in row.iter(f"{MAIN_NS}c"):
                m = _CELL_REF.match(c.get("r", ""))
                col = column_index(m.group(1)) if m else len(cells) + 1
                kind = c.get("t")
                v = c.find(f"{MAIN_NS}v")
                if kind == "inlineStr":
                    value = _text(c)
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                else:
                    value = v.text
                cells[col] = value
                width = max(width, col)
        last = max(rows) if rows else 0
        for r in range(1, last + 1):
            cells = rows.get(r, {})
            yield name, r, [cells.get(i) for i in range(1, width + 1)]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def _decode_batches(root_uri: str):
    prefix = root_uri.rstrip("/") + "/"

    def run(batches):
        rows = []
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                path = path.as_py()
                rel = path[len(prefix):] if path.startswith(prefix) else path
                for row in decode_workbook(content.as_py()):
                    rows.append((rel, *row))
                    if len(rows) == BATCH_ROWS:
                        yield _record_batch(rows)
                        rows = []
        if rows:
            yield _record_batch(rows)

    return run


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook under ``root`` (recursively) as sheet rows with paths relative to ``root``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root).select("path", "content"))
    ship_package(spark)
    return files.coalesce(READERS).mapInArrow(_decode_batches(_as_uri(root)), SHEET_ROWS_SCHEMA)


def _as_uri(root: str) -> str:
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root):
        return root
    return "file:" + root
