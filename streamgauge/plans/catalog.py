"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamgauge.plans import (
    load,
    logs,
    pairs,
    progress,
    record_steps,
    runs,
    sales,
    sensors,
    stream_steps,
    topics,
    window_steps,
)

Query = Callable[[SparkSession, str], DataFrame]

_DOMAIN_MODULES = (sales, sensors, pairs, topics, load, runs, logs, progress)
_STEP_MODULES = (record_steps, window_steps, stream_steps)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in (*_DOMAIN_MODULES, *_STEP_MODULES)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
