"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "salesmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool so small, independent Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
