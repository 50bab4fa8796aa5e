"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adloom.queries import (
    accounts,
    ads,
    all_sources,
    delivery,
    event_streams,
    insights,
    learned,
    mail,
    report_files,
)

_MODULES = (
    accounts,
    ads,
    insights,
    mail,
    report_files,
    all_sources,
    delivery,
    event_streams,
    learned,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
