"""Reference SQL stating what queries return, one ``<query>.sql`` file each.

The SQL runs on DuckDB over the input tables registered as views under their
table names; tests compare each query's Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
