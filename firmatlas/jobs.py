"""Discover the library's jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmatlas import plans, streaming

# A job's second parameter is its input location.
_INPUT_PARAMS = ("source", "base_url", "landing", "warehouse")


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    param_names = list(signature.parameters)
    takes_input = (
        len(param_names) > 1
        and param_names[0] == "spark"
        and param_names[1] in _INPUT_PARAMS
    )
    return takes_input and signature.return_annotation == "DataFrame"


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function that takes a Spark session and an input location and returns a DataFrame.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(func)
                ):
                    jobs[name] = func
    return jobs
