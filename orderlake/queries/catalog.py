"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import bronze, gold, history, models, quality, silver, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: function
        for module in (bronze, silver, history, gold, quality, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_description(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]
