"""Create the Spark session for the jobs and run independent actions on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
# A fact row takes about 10 bytes in Parquet and 240 in memory during cleaning, so each task needs about 400 MB.
INPUT_BYTES_PER_PARTITION = 16 * 2**20
# Above this limit, the overhead of many small shuffle blocks outweighs the cost of spilling.
MAX_SHUFFLE_PARTITIONS = 50_000
# Spark estimates unknown sizes in the exabyte range.
UNKNOWN_BYTES = 2**56

# These options do not affect results, so the jobs can also run on an externally created session.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short, similar queries, so keep planning and codegen overhead low.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended options. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("rxbeat").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame (total file size for a table) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without running a job. Unknown sizes count as 0."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size()))
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def get_config_bytes(spark: SparkSession, key: str) -> int:
    """Return a size from the session config, such as ``128m``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def size_shuffles(largest_df: DataFrame) -> None:
    """Set the session's shuffle partition count from its largest table, unless it was set at submit time.

    AQE coalesces partitions for smaller shuffles.
    """
    spark = largest_df.sparkSession
    if not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        num_partitions = min(
            estimate_size_bytes(largest_df) // INPUT_BYTES_PER_PARTITION,
            MAX_SHUFFLE_PARTITIONS,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not leave the cluster idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
