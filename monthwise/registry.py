"""Registry of jobs that the CLI can run by name."""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("monthwise.plans", "monthwise.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function with the signature `(spark, source, **options)` as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all batch and streaming jobs, keyed by name."""
    for package in map(import_module, _JOB_PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_jobs.items()))
