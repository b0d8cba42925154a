"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/{job}.sql`` file reads the stored tables as views named after them
and computes the job's result independently of Spark; the tests compare the
two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference statement."""
    folder = resources.files("pricepanel.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files("pricepanel.plans") / "sql" / f"{name}.sql").read_text()
