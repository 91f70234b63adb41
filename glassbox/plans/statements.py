"""Reference SQL for the jobs whose results can be stated in SQL.

Each ``sql/<name>.sql`` file computes, over views named after the tables,
what the job of the same name returns. They serve as independent checks
of the Spark plans: DuckDB runs them on one machine over the same files.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text for ``name``."""
    return resources.files("glassbox.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("glassbox.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
