"""The same queries stated in plain SQL over the raw source tables.

Each ``NAME.sql`` computes what the job of the same name returns, written in
a portable SQL dialect (DuckDB's) with one view per source table. They state
the expected results independently of Spark, for tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text for one job."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
