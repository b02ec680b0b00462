"""Query discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.intake",
    "plans.catalog",
    "plans.quality",
    "plans.history",
    "plans.market",
    "plans.matching",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    modules = [import_module(f"shelfwatch.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
