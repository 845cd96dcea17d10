"""DuckDB reference SQL for some datasets, kept beside their code as ``<dataset>.sql``.

Each file states a dataset's result over the landed tables registered as
views under their table names; the tests compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
