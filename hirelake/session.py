"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

QUERY_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot-key rows compress so well that the default thresholds would miss partitions with tens of millions of rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Duplicate keys are valid JSON, but by default they would fail the whole file.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile methods above this size, and casting a wide table can generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Write valid and rejected rows to their partitions concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Parsing 1 MiB of these feeds takes longer than opening a file, so it justifies a separate task.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Capturing the Python call site of every column expression slows down query construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

CONCURRENT_JOBS = 8

_PARTITION_DISCOVERY_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` extends or overrides them."""
    builder = SparkSession.builder.appName("hirelake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_query_settings(spark)
    return spark


def apply_query_settings(spark: SparkSession) -> None:
    """Apply the settings the jobs rely on to an existing session, without overriding explicitly set values."""
    # By default, listing a load's input files launches one task per file.
    discovery_conf = {
        _PARTITION_DISCOVERY_SETTING: str(
            max(spark.sparkContext.defaultParallelism, CONCURRENT_JOBS)
        )
    }
    for key, value in (QUERY_SETTINGS | discovery_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that jobs on small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent callables concurrently using :func:`map_in_parallel`."""
    return map_in_parallel(spark, lambda step: step(), steps)
