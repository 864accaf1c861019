"""Registry of query entry points: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "streaming",
    "ingest",
    "catalog",
    "exports",
    "reports",
    "risk",
    "privacy",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a directory of tables."""
    modules = (
        import_module(f"paytide.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
