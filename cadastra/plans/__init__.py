"""Whole jobs composed from the operators: analyses, preparation, validation.

``sql/`` holds, for the jobs whose result plain SQL can state, a DuckDB
statement over the same tables that computes the expected answer; the tests
compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
