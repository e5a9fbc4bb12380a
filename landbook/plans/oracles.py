"""SQL statements that state what some jobs return, for checking them.

Each statement runs on DuckDB over views named after the input tables and
must return the same rows as the job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_for(name: str) -> str:
    """The SQL text stored beside the job as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
