"""Registry of predefined queries by name, built from the public functions of the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallwatch.queries import (
    crawls,
    feed_steps,
    feeds,
    load_steps,
    models,
    places,
    review_steps,
    streams,
    tables,
    texts,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    tables,
    crawls,
    texts,
    places,
    feeds,
    streams,
    models,
    load_steps,
    review_steps,
    feed_steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def purpose(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
