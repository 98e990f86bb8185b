"""Catalog of built-in queries. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "harvest",
    "cleaning",
    "quality",
    "warehouse",
    "reports",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"rentloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
