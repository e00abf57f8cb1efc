"""Helpers for creating and configuring a SparkSession and choosing job parallelism."""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_DEFAULTS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code and share it across streaming queries to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    name: str = "streamgauge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with this package's defaults. Jobs also accept other sessions."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Enable parsing of JSON objects with duplicate keys, as :func:`build_session` does.

    The parsers call this for externally created sessions. The setting stays enabled because their
    results are lazy. If it is explicitly disabled, raise ``ValueError`` and leave it unchanged.
    """
    current_value = spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None)
    if current_value is None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    elif current_value.lower() != "true":
        raise ValueError(f"parsing payloads needs {ALLOW_DUPLICATE_KEYS_CONF} to be on")


def register_package_by_value() -> None:
    """Register this package for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that adaptive query execution cannot size from its input.

    Use the configured number of shuffle partitions if set, otherwise one task per core. With
    dynamic allocation, the fallback is at least Spark's default number of shuffle partitions.
    """
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is not None:
        return int(spark.conf.get(key))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(key)) if dynamic_allocation else 1,
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings under a lock, restoring them on exit."""
    with _SETTINGS_LOCK, private_settings(spark, values):
        yield


@contextmanager
def private_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Like :func:`session_settings`, but without the lock.

    Use only on a session that no other thread shares, such as a streaming query's.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
