"""Spark session helpers and the configuration that the library's queries rely on."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SKEW_JOIN_SETTINGS = {
    # By default, AQE does not split a skewed join key if the next step groups by that key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Without this, a finished query's shuffle files remain until the JVM garbage-collects its plan.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs are single-session and non-interactive, so these two features only slow down planning.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SESSION_DEFAULTS = {
    **SKEW_JOIN_SETTINGS,
    # Prefer a shuffled hash join to a sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def start_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session. Leave ``master`` unset to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _SESSION_DEFAULTS)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run independent steps concurrently and return their results in input order.

    This lets Spark schedule one step's tasks on the cores that another leaves idle during query
    planning or while waiting for stragglers.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
        return [future.result() for future in futures]


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
