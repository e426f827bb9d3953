"""Discovery of named queries and their SQL definitions."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from feedgauge import plans

Query = Callable[[SparkSession, str], DataFrame]


def _iter_plan_modules() -> Iterator[ModuleType]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        yield importlib.import_module(module_info.name)


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _iter_plan_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def discover_sql_definitions() -> dict[str, str]:
    """Return the available DuckDB SQL by query name. The constant ``NAME_SQL`` defines the query ``name``."""
    return {
        name.removesuffix("_SQL").lower(): sql
        for module in _iter_plan_modules()
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }
