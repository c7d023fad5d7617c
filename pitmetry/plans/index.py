"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitmetry.plans import (
    catalog,
    changes,
    history,
    maintenance,
    monitoring,
    prediction,
    quality,
    similarity,
    statistics,
    streams,
)

QUERY_MODULES = (
    monitoring,
    statistics,
    history,
    maintenance,
    quality,
    catalog,
    changes,
    similarity,
    prediction,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
