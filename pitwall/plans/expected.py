"""Expected results written as plain SQL, for checking the Spark jobs.

Each ``sql/<job>.sql`` file computes what the job of that name returns,
written independently in DuckDB SQL over the raw tables registered as views
under their table names.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
