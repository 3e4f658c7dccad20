"""Runnable jobs.

Each job takes ``(spark, tables_dir)`` plus keyword run parameters, reads the
tables it needs from ``tables_dir``, applies the operators and performs the
writes its purpose requires (report files, new table versions, extracts).
It returns the result as a DataFrame.  Reference SQL that states a job's
result for DuckDB lives beside the jobs in ``sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns with its defaults."""
    return resources.files("tapflow.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("tapflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
