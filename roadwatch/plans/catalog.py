"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import (
    detection,
    enforcement,
    learning,
    live,
    loading,
    quality,
    safety,
    traffic,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        detection,
        loading,
        live,
        enforcement,
        safety,
        quality,
        traffic,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters) == ["spark", "tables"]
}
