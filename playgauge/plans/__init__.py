"""Predefined queries over a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that can be expressed in plain SQL have a reference implementation in an adjacent ``*_SQL`` constant
(DuckDB dialect, written for clarity rather than scale). The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
