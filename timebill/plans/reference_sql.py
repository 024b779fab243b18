"""Reference SQL for the named queries, one ``.sql`` file per query in ``reference_sql/``.

Each file states in DuckDB SQL, over the tables registered as views under their
names, what its query returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("reference_sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
