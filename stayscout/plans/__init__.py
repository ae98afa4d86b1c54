"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`stayscout.sources.tables`. Queries that run a write
job or a stream use a fresh scratch directory and return the output written there. The ``*_sql``
modules provide equivalent DuckDB SQL, used as an independent reference in tests.
"""

import importlib
import inspect
from collections.abc import Callable

QUERY_MODULES = (
    "release",
    "cities",
    "lodging",
    "zones",
    "investment",
    "sentiment",
    "pulse",
    "streams",
)


def find_queries() -> dict[str, Callable]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
