"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables (see :mod:`playlog.tables`). Jobs
that load data never touch the input folder: they copy the stored tables into a
fresh folder under the session's shared checkpoint folder, load into that copy
and return what they read back.

Where a job's result can be stated in plain SQL, the SQL sits beside it as
``<job>.sql`` in this folder; :func:`statement_sql` returns it. It runs on
DuckDB over the same tables registered as views under their names, and the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def statement_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, if one exists."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
