"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhour.queries import (
    activity,
    estimates,
    intake,
    jobs,
    quality,
    schedule,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        jobs,
        upkeep,
        schedule,
        intake,
        quality,
        activity,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_query_sql(name: str) -> str | None:
    """Return the query's DuckDB SQL equivalent, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
