"""Reference SQL for the exactly specified jobs, as independent DuckDB/ANSI statements.

Each ``<job>.sql`` file states in plain SQL what the job of the same name in
``pitwall.jobs`` returns, over views named after the raw tables. The test suite runs them on
an embedded DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
