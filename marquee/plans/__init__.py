"""Whole jobs of ``(spark, folder)``: read the tables, run the operators, write results."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Plain SQL stating what the job ``name`` returns, for checking it with another engine.

    The SQL reads the source tables as views of the same names.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
