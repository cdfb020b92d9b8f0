"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is one query over the input
tables registered as views under their own names.  Tests run the SQL with
DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


ALL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
