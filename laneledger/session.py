"""Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    # Lookups too large to broadcast use a shuffle join, so skewed partitions must be split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Memory that Spark reserves for internal use in each JVM heap.
_RESERVED_BYTES = 300 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for billing jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("laneledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def task_memory(spark: SparkSession) -> int:
    """Estimate how many bytes a task can sort without spilling when all cores are in use."""
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    cores = context.defaultParallelism()
    if context.isLocal():
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    else:
        heap_bytes = conf.getSizeAsMb("spark.executor.memory", "1g") * 2**20
        num_executors = max(context.getExecutorMemoryStatus().size() - 1, 1)
        cores = conf.getInt("spark.executor.cores", cores // num_executors)
    task_slots = max(cores // conf.getInt("spark.task.cpus", 1), 1)
    return int(
        (heap_bytes - _RESERVED_BYTES)
        * conf.getDouble("spark.memory.fraction", 0.6)
        / task_slots
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def required_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session config with ``settings``, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
