"""SparkSession setup and the session configuration used by the library."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_KEY = "spark.wakeline.taskRows"
BROADCAST_BYTES_KEY = "spark.wakeline.broadcastBytes"
SORT_ROWS_KEY = "spark.wakeline.sortRows"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load overflows the default codegen cache, and the next load needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # With one session per application, a class loader per session only slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A long-running stream would otherwise keep the checkpoints of all its micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the runtime of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("wakeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may process before skew handling applies."""
    return int(spark.conf.get(TASK_ROWS_KEY, "400000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], n_sort_rows: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for a downstream sort of `n_sort_rows` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use. If one
    wave of tasks can handle the sort, the DataFrame is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(
        n_sort_rows
        / parallelism
        / int(df.sparkSession.conf.get(SORT_ROWS_KEY, "1500000"))
    )
    return df.repartition(n_waves * parallelism, *keys) if n_waves > 1 else df


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
