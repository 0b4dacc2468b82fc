"""DuckDB SQL stating what each query returns, one ``NAME.sql`` per query.

The statements read the input tables as views named after them and serve as
independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text that states the result of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all queries with a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
