"""Named queries over a directory of archived tables. Each takes (spark, data_dir).

Queries that can be expressed in SQL have a matching `<NAME>_SQL` constant with a straightforward
DuckDB implementation. The tests use it as the reference for the Spark results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.queries import (
    action_log,
    audience,
    catalog,
    feed_streams,
    lookups,
    market,
    networks,
    recommendations,
    steps,
    viewer_streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    catalog,
    action_log,
    recommendations,
    steps,
    lookups,
    audience,
    networks,
    viewer_streams,
    feed_streams,
    market,
]


def all_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
