"""SparkSession setup and helpers for temporary settings, caching and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders slow code generation and are unnecessary for a single application.
    "spark.sql.artifact.isolation.enabled": "false",
}

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods. Above this limit, Spark falls back to code that it can split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Active ``temporary_settings`` overrides per (session, key), newest first, followed by the original value.
_applied_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def start_session(
    name: str = "tieout", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the SQL defaults."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the original values on exit.

    Blocks in different threads may overlap. The original value is restored when the last one exits.
    """
    with _settings_lock:
        for key, value in settings.items():
            _applied_values.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).insert(0, value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in settings.items():
                _remove_setting_override(spark, key, value)


def _remove_setting_override(spark: SparkSession, key: str, value: str) -> None:
    values = _applied_values[spark, key]
    values.remove(value)
    if values[0] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, values[0])
    if len(values) == 1:
        del _applied_values[spark, key]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage.

    The cache is read only once or twice, which does not justify heap space or compression.
    """
    with temporary_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to avoid leaving executors idle."""
    return [future.result() for future in run_all_settled(spark, *actions)]


def run_all_settled(spark: SparkSession, *actions: Callable[[], T]) -> list[Future[T]]:
    """Like ``concurrently``, but return the completed futures instead of raising the first failure."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        return [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
