"""Predefined queries over a directory of input tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet`` per entry
in ``schemas.INPUT_SCHEMAS``. Queries that write data use a new warehouse under the shared
scratch directory and never modify their inputs.

Where a query can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference
implementation, and the tests check that both return the same results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "catalog",
    "dashboard",
    "documents",
    "learning",
    "live",
    "messages",
    "orbits",
    "tracks",
    "upkeep",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in ``QUERY_MODULES``), keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
