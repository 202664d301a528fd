"""Finds the ready-made queries, which all take a session and a folder of input tables, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = [
    "plans",
    "backtest",
    "catalog",
    "indicators",
    "signals",
    "quality",
    "research",
    "streaming",
]


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every area's ``queries`` module."""
    modules = [import_module(f"barspark.{area}.queries") for area in _QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
