"""Job registry. A job is a public function in a ``jobs`` module that takes a SparkSession and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "reports",
    "networks",
    "streaming",
    "sketches",
    "learning",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's jobs by name, in definition order."""
    module = import_module(f"ledgerhouse.{package}.jobs")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all packages by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
