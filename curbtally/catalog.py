"""Query catalog: discovers the library's queries by function signature."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbtally import learning, plans

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all public functions taking ``(spark, data_dir)``, keyed by name, excluding ``read_`` input helpers."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
