"""Registry of built-in queries, discovered from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "plans",
    "analytics",
    "dashboard",
    "quality",
    "streaming",
    "models",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's queries, keyed by name. Each query takes a SparkSession and a data directory."""
    module = import_module(f"payloom.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages in ``PACKAGES``, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
