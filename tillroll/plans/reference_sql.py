"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each statement runs over the raw tables registered as views under their own names.  They are an
independent restatement of the jobs' rules, used to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement in `sql/<name>.sql`."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
