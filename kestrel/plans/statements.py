"""SQL statements that state, independently of the Spark plans, what some queries return.

Each ``<query>.sql`` file sits beside the module that builds that query. The statements
use DuckDB syntax over views named after the input tables; the tests run them on small
tables and compare results with the Spark output.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent.parent


def statement_files() -> dict[str, Path]:
    """Every statement file in the package, by query name."""
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def statement(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    files = statement_files()
    if name not in files:
        raise KeyError(f"no statement for {name}")
    return files[name].read_text()


def all_statements() -> dict[str, str]:
    return {name: path.read_text() for name, path in statement_files().items()}
