"""Discover the named queries for the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hoopmill.plans import (
    data_quality,
    evaluation,
    exports,
    ingest,
    monitoring,
    performance,
    refresh,
    reports,
    streams,
    training,
)

TOPIC_MODULES = (
    ingest,
    exports,
    data_quality,
    performance,
    training,
    evaluation,
    reports,
    monitoring,
    refresh,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
