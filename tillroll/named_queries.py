"""Registry of the named queries that run on a data directory.

A query is a public function in a package's ``queries`` module. It takes a SparkSession and the
directory containing the input tables, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "analytics",
    "quality",
    "maintenance",
    "streaming",
    "models",
)


def get_named_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = [import_module(f"tillroll.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
