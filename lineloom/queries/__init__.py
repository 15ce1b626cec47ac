"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of ``<table>.parquet``.

Most queries have a matching ``*_SQL`` constant with the equivalent DuckDB SQL. It serves as the query's
specification, and the tests compare the two results. Queries that write files use a temporary work folder; use
:mod:`lineloom.jobs` or :mod:`lineloom.streaming` to persist the output.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
