"""Spark session setup, recommended job settings and helpers for running actions concurrently.

None of the settings affect results.
"""

import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without a master, the one given to `spark-submit` is used."""
    builder = SparkSession.builder.appName("cohortflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless explicitly disabled.

    By default, Spark skips the optimization if the next step can reuse the join's partitioning,
    which is the case whenever a join on subject is followed by a per-subject aggregation.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, True)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH so they can import it without installing it."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. If one fails, the others still finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]


def memoize(compute: Callable[[], T]) -> Callable[[], T]:
    """Cache the result of an expensive call. Concurrent callers block until it is computed."""
    lock, cached_compute = Lock(), cache(compute)

    def get_value() -> T:
        with lock:
            return cached_compute()

    return get_value
