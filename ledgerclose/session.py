"""SparkSession creation, configuration and execution helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs that repeat their steps generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Grouping or sorting this many journal rows uses a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

# Approximate size of a row with a few codes and amounts in a compressed shuffle file.
SHUFFLED_ROW_BYTES = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("ledgerclose")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with additional SQL settings that are isolated from concurrent jobs."""
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions to split ``rows`` into about ``ROWS_PER_TASK`` each.

    Spark sizes tasks by core count and compressed bytes, so in a stage that retains nearly every
    row, per-task memory would grow with the table. This scales the number of tasks instead.
    """
    num_tasks = ceil(rows / ROWS_PER_TASK)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    partition_defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    settings = {
        key: str(max(num_tasks, int(spark.conf.get(key, None) or default)))
        for key, default in partition_defaults.items()
    }
    partition_bytes = ROWS_PER_TASK * SHUFFLED_ROW_BYTES
    settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(partition_bytes)
    with temporary_settings(spark, settings if num_tasks > 1 else {}):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
