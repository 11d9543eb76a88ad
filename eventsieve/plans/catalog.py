"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from eventsieve.plans import (
    alerts,
    audience,
    estimates,
    events,
    feed_quality,
    learned,
    records,
    stored,
    trends,
    visits,
)

MODULES = (
    records,
    stored,
    events,
    trends,
    feed_quality,
    alerts,
    visits,
    audience,
    estimates,
    learned,
)


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
