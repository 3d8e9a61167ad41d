"""Predefined queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Configurable queries also accept `rules`, and queries that write output use a new subdirectory of the shared scratch
directory. Where a result can be expressed in SQL, a constant next to the query holds the reference SQL in DuckDB's
dialect. That SQL favors clarity over performance, and the tests validate the query against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name: this package's public functions whose first parameters are `spark` and `data_dir`."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    queries = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return dict(sorted(queries.items()))
