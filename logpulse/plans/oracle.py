"""Reference SQL of the jobs, for checking them against another engine.

Each file in ``sql/`` states in plain SQL (DuckDB dialect, tables as views
under their own names) what one job returns.  Jobs whose result is
approximate, or whose text form is open, have no file here or are only
compared within their stated bounds.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
