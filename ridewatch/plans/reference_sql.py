"""Reference SQL for jobs whose result can be stated exactly.

Each ``sql/<job>.sql`` file computes the job's result in plain SQL (DuckDB
dialect) over views named after the landed tables.  The test suite runs the
job on Spark and the SQL on DuckDB and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("ridewatch.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return (resources.files("ridewatch.plans") / "sql" / f"{job}.sql").read_text()
