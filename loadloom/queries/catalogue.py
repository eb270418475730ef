"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadloom.queries import (
    dashboard,
    health,
    learning,
    pairs,
    readings,
    storage,
    streams,
    traces,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        dashboard,
        readings,
        pairs,
        traces,
        learning,
        health,
        storage,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
