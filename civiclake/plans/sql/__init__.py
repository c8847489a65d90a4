"""Reference SQL for the queries, for checking them against an independent engine.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect) what the query
of the same name returns, over the landed tables registered as views under
their table names.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


REFERENCE_SQL = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_DIR.glob("*.sql"))}
