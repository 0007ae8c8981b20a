"""DuckDB reference SQL for queries whose result SQL can state, one ``<query>.sql`` file each.

Each file is a single SELECT over the views ``fine_lines``, ``weather_lines`` and
``gazetteer_lines``; the tests run it and compare its rows with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
