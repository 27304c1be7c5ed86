"""Built-in analysis jobs, with one subpackage per domain.

A job is a function that takes a SparkSession, a data directory and optional settings. It returns a DataFrame, or a dict
of DataFrames when one model fit produces several tables. Jobs that can be expressed in plain SQL have a DuckDB
reference query in the same package as an independent check.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module, resources


def get_all_jobs() -> dict[str, Callable]:
    """Return all jobs keyed by name, ordered by subpackage."""
    packages = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL equivalent to a job with its default settings, or ``None`` if there is none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
