"""Discover the available jobs.

A job is a public function in a domain package that takes ``(spark, folder, ...)`` and returns a
DataFrame. Any such function is automatically exposed on the command line.
"""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from functools import cache
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "forecast",
    "streaming",
    "reports",
    "audits",
    "customers",
    "usage",
    "models",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    packages = [import_module(f"loadcast.{name}") for name in PACKAGES]
    modules = [
        import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(modules)


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    leading_parameters = list(inspect.signature(function).parameters)[:2]
    return leading_parameters == [
        "spark",
        "folder",
    ] and not function.__name__.startswith("_")
