"""The jobs, one subpackage per subject area.

Each subpackage holds the job code and, beside it, one ``.sql`` file per job
whose result a plain SQL statement can state.  Those statements are written
for DuckDB over the raw tables registered as views under their own names, and
the test suite compares every job with its statement.
"""

from __future__ import annotations

from importlib import resources


def statement_sql(area: str, name: str) -> str:
    """The SQL statement stating what job ``name`` of subpackage ``area`` returns."""
    return resources.files(f"tidewater.plans.{area}").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement_names(area: str) -> list[str]:
    files = resources.files(f"tidewater.plans.{area}").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
