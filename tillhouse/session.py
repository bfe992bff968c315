"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 12
# Parquet data expands roughly 20x in memory, so a task can sort this much input without spilling.
FILE_BYTES_PER_TASK = 16 * 1024 * 1024

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load compiles a few hundred classes and reuses them for the next extract.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column costs more than planning a small table's load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the project's default settings. Resource sizing is left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bounded_tasks(
    spark: SparkSession,
    table_bytes: int,
    per_task: int = FILE_BYTES_PER_TASK,
    short_rows: bool = False,
) -> Iterator[None]:
    """Temporarily cap partition size so the task count scales with ``table_bytes``, the largest table's size on disk.

    Short rows expand in memory after a shuffle as much as file data does, so ``short_rows`` applies the same cap to
    AQE partition coalescing. Settings are only ever tightened, are restored on exit, and do not affect results.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    overrides = {}
    if per_task < min(table_bytes, sql_conf.filesMaxPartitionBytes()):
        overrides["spark.sql.files.maxPartitionBytes"] = per_task
    if (num_tasks := math.ceil(table_bytes / per_task)) > shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = num_tasks
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    if short_rows and per_task < min(
        table_bytes, parse_bytes(spark.conf.get(advisory_size_key))
    ):
        overrides[advisory_size_key] = per_task
    with session_settings(spark, overrides):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, wanted: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small tables do not leave the cluster idle.

    Returns the results in input order. Any exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run zero-argument jobs using ``map_concurrently``."""
    return map_concurrently(spark, jobs, lambda job: job())
