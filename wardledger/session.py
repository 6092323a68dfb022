"""Spark session setup and helpers for running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    FORCE_SKEW_SPLIT: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single seven-table load generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression dominates planning time for wide rows.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs, which also run on any caller-provided session."""
    builder = SparkSession.builder.appName("wardledger").config(
        map=SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: bool | int) -> bool:
    """Set a SQL config unless it already has an explicit value; return whether it was applied."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    return is_unset


def submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    action: Callable[..., Any],
    *args: Any
) -> Future:
    """Submit `action` to `pool` under the caller's job group, so cancelling the group cancels it."""
    return pool.submit(inheritable_thread_target(spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply `action` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
