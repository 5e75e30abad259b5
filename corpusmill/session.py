"""SparkSession creation and parallelism helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type lets readers prune row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Omit ``master`` to use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("corpusmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(options or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or one partition per core if unset.

    On a cluster the fallback is never below Spark's default shuffle partition count, because more
    executors may start later and a streaming query keeps its initial partition count permanently.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(conf_key)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
