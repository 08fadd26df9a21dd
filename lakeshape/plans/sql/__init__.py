"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file computes the same rows as the query of that name,
over the lake's tables registered as views under their own names.  Tests run
both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text for ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
