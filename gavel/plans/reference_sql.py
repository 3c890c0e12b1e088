"""DuckDB SQL that states what a job returns, one .sql file per job, used to test the jobs.

The SQL reads the marketplace tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
