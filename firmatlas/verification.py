"""Reference SQL queries for verifying job results with an independent engine.

A job whose result can be expressed exactly has a ``<job name>.sql`` file next to its module.
Approximate jobs and models have queries for the ground truth they are evaluated against. The files
use the DuckDB dialect and read either the raw tables by name or the typed views in
``typed_tables.sql``. Spark never runs them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_TYPED_TABLES_SQL_PATH = Path(__file__).with_name("typed_tables.sql")


def _get_sql_path(job: Callable, name: str | None = None) -> Path:
    return Path(inspect.getfile(inspect.unwrap(job))).with_name(
        f"{name or job.__name__}.sql"
    )


def read_job_sql(job: Callable, name: str | None = None) -> str:
    """Read ``<name>.sql`` from the directory of the job's module. ``name`` defaults to the job's name."""
    return _get_sql_path(job, name).read_text("utf-8")


def has_expected_sql(job: Callable) -> bool:
    return _get_sql_path(job).exists()


def prepend_typed_views(query: str) -> str:
    """Prepend the typed view definitions so that ``query`` can reference them."""
    return f"{_TYPED_TABLES_SQL_PATH.read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"


def build_expected_sql(job: Callable) -> str:
    """Build a single query that returns the expected rows of ``job`` with its default parameters."""
    return prepend_typed_views(read_job_sql(job))
