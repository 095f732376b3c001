"""Discover warehouse queries and tables so the CLI can look them up by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from fleetmart.storage.table import TableSpec

_PACKAGES = "clients corrections demand finance fleet models plans quality streaming warehouse".split()


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `queries` modules by name. Each takes a SparkSession and the source data."""
    return {
        name: function
        for module in _import_modules()
        if module.__name__.endswith(".queries")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_tables() -> dict[str, TableSpec]:
    """Return the spec of every table that a job can write, keyed by table name."""
    return {
        spec.name: spec
        for module in _import_modules()
        for spec in vars(module).values()
        if isinstance(spec, TableSpec)
    }


def _import_modules() -> list[ModuleType]:
    packages = [import_module(f"fleetmart.{name}") for name in _PACKAGES]
    return [
        import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
