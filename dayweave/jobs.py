"""Job discovery. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("models", "plans", "quality", "analytics", "learning", "streaming")


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"dayweave.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                (name, job)
                for name, job in functions
                if job.__module__ == module_info.name and _is_job(job)
            )
    return jobs


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
