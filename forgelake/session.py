"""Utilities for creating a Spark session and sharing it between concurrent jobs."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with any caller-provided session.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("forgelake").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(
    spark: SparkSession,
    row_count: int,
    fewest_rows: int = 20_000,
    max_rows: int = 2_000_000,
) -> int:
    """Return the task count per step of an iterative job: one per core, fewer for small inputs, more for large ones."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / fewest_rows)
    )
    return max(1, usable_cores, math.ceil(row_count / max_rows))


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that copies the caller's configuration and applies ``settings`` without affecting other jobs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as exc:
            # A builder can add application-level settings to a running session, but conf.set() rejects them.
            if not (exc.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. When threads overlap, the last to exit restores the original values."""
    with _lock:
        for name, value in settings.items():
            if not _setting_ref_counts[spark, name]:
                _original_settings[spark, name] = spark.conf.get(name, None)
            _setting_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name in settings:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    _restore_setting(spark, name, _original_settings.pop((spark, name)))


def _restore_setting(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that small steps can use the cores that large ones leave idle.

    All steps finish before the first failure is raised, so nothing is still running when the caller retries.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
