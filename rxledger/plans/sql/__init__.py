"""Reference SQL for the jobs whose results can be stated in plain SQL.

Each ``<job>.sql`` file computes, in DuckDB's dialect over the registry
tables registered as views under their own names, the same result as the job
of that name. The SQL is written independently of the Spark code and serves
to check it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
