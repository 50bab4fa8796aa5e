"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16

# These settings don't affect query results, so any other session also works.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a quarter's daily partitions on the driver is faster than running a job with one task each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # By default, sketch aggregation falls back to sorting the remaining rows once a task exceeds 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A stream reruns dozens of plans in every micro-batch; these settings let it reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("adloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so small tables don't leave the cluster idle.

    Results are returned in the order of `actions`. The first error is raised after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
