"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` file computes the result of the job of the same name with
its default parameters, over views named after the tables. The test suite
runs both and compares; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(
        encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
