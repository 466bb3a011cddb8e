"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fact tables are partitioned by month, and one task per partition would cost more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A refresh generates several hundred classes; with the default cache size of 100, many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("hearthmart").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Bind ``df`` to an isolated session that inherits its current config and applies ``defaults`` to unset keys.

    Modifying the shared session instead would affect concurrent jobs mid-run.
    """
    spark = df.sparkSession
    isolated_session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll).items():
        if isolated_session.conf.get(key, None) != value:
            # A streaming session also lists application-level configs, which cannot be set per session.
            with suppress(AnalysisException):
                isolated_session.conf.set(key, value)
    return bind_to_session(df, isolated_session)


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session in the same Spark application."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job(item)`` for all items concurrently, so small jobs can use cores that large ones leave idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct jobs concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())


def once(job: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize ``job`` per item. Concurrent calls for the same item block until its result is available."""
    cached_job, locks = cache(job), {}

    def wrapper(item: Item) -> Result:
        with locks.setdefault(item, Lock()):
            return cached_job(item)

    return wrapper
