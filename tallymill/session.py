"""SparkSession factory with configuration tuned for these jobs.

The configuration only affects performance. Results do not depend on the session time zone or the number of shuffle
partitions, so the jobs also run in an externally created session. If that session has ANSI mode disabled, division by
zero or an invalid cast in a formula still returns null, but is not recorded as a failure.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches and small sets are aggregated for many groups at once; by default Spark falls back to sorting after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # A load generates more classes than the default cache size of 100, so a stream would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _build_local_config(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Spark renders every plan for the web UI at every stage, even when the UI is disabled.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    cores: int | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Build a local session with ``cores`` cores, or use the ``spark-submit`` master if ``cores`` is omitted."""
    local_config = _build_local_config(cores) if cores else {}
    return (
        SparkSession.builder.appName("tallymill")
        .config(map=_DEFAULT_SPARK_CONFIG | local_config | (config_overrides or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster underutilized."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
