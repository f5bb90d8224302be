"""Registry of named queries: the public functions in each package's ``queries`` module.

Each query takes a Spark session and a data directory, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "plans.loading",
    "plans.reports",
    "plans.steps",
    "plans.quality",
    "plans.history",
    "plans.market",
    "plans.geography",
    "plans.estimates",
    "plans.models",
    "streaming",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    modules = [
        import_module(f"voltledger.{package}.queries") for package in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
