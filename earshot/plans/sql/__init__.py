"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each statement reads the catalog tables as views under their table names and
uses the same example arguments as the job's defaults.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
