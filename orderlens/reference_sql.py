"""Reference SQL kept beside the operators, one ``<query>.sql`` file per query.

Each file states, in plain SQL over the tables registered as views under their
own names, what a query returns. The test-suite runs it in DuckDB and compares
the result with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package folders."""
    matches = sorted(_PACKAGE.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(f"no reference SQL named {name}")
    return matches[0].read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _PACKAGE.rglob("*.sql"))
