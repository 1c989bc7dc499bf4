"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Queries that persist tables write to a new directory under ``spark.checkpoint.dir``. Each module has
a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: query
        for module_name in module_names
        if not module_name.endswith("_sql")
        for name, query in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if query.__module__ == module_name and not name.startswith("_")
    }
