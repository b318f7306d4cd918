"""Reference SQL for the reports, written for DuckDB over the landed tables.

Each ``<report>.sql`` file states in plain SQL what the report of the same name
returns, with the landed tables registered as views under their table names.
Tests run both and compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
