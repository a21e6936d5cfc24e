"""Look up predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymeans import queries

HELPER_MODULES = ("catalog", "inputs", "sql")


class Query(NamedTuple):
    """A query function taking ``(spark, data_dir)`` and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in HELPER_MODULES:
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry
