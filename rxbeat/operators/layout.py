"""Partitioning strategies for fact tables that bound task size and suit the step after cleaning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rxbeat.session import (
    MAX_SHUFFLE_PARTITIONS,
    estimate_input_bytes,
    get_config_bytes,
)

# A partitioning strategy that co-locates rows with the same grain key.
Layout = Callable[[DataFrame, Sequence[str]], DataFrame]

# A fact row takes about 10 bytes in Parquet and 240 during cleaning, so a task needs 100 to 500 MB.
TARGET_TASK_BYTES = 4 * 2**20
MAX_TASK_BYTES = 20 * 2**20
# Spark writes up to this many shuffle partitions without buffering rows, so increase task size before exceeding it.
UNBUFFERED_PARTITIONS = 200
SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"


def task_count(size: int) -> int:
    """Return the number of tasks for ``size`` bytes of input files."""
    num_tasks = max(
        min(size // TARGET_TASK_BYTES, UNBUFFERED_PARTITIONS),
        size // MAX_TASK_BYTES + 1,
    )
    return min(num_tasks, MAX_SHUFFLE_PARTITIONS)


@contextmanager
def bounded_scans(spark: SparkSession) -> Iterator[None]:
    """Cap the file split size for actions in this context, so that tasks can aggregate or sort without spilling."""
    if get_config_bytes(spark, SPLIT_SIZE_CONFIG_KEY) <= MAX_TASK_BYTES:
        yield
        return
    original_split_size = spark.conf.get(SPLIT_SIZE_CONFIG_KEY)
    spark.conf.set(SPLIT_SIZE_CONFIG_KEY, MAX_TASK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SIZE_CONFIG_KEY, original_split_size)


def repartition_by_size(
    rows: DataFrame, *keys: str, in_order: bool = False
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from input file size. Spark decides for small inputs."""
    size = estimate_input_bytes(rows)
    repartition = rows.repartitionByRange if in_order else rows.repartition
    if size <= MAX_TASK_BYTES:
        return repartition(*keys)
    return repartition(
        max(task_count(size), rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def by_grain(rows: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Hash partition on the full grain, which distributes rows evenly even if one key column is skewed.

    Without this, partial aggregation holds every grain key in a file split, nearly one per row.
    Repartitioning is skipped only when the whole input fits in one task.
    """
    return (
        repartition_by_size(rows, *grain)
        if estimate_input_bytes(rows) > MAX_TASK_BYTES
        else rows
    )


def by_month(rows: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Range partition with the month as the leading key, so that writes compress well and produce few files."""
    return repartition_by_size(
        rows, "month_id", *(key for key in grain if key != "month_id"), in_order=True
    )


def by_doctor_range(rows: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Range partition with the doctor as the leading key, so that later per-doctor aggregations shuffle less data.

    A doctor with many grain keys can span partitions. Small facts and those without ``doctor_id`` use ``by_grain``.
    """
    if "doctor_id" not in grain or estimate_input_bytes(rows) <= MAX_TASK_BYTES:
        return by_grain(rows, grain)
    return repartition_by_size(
        rows, "doctor_id", *(key for key in grain if key != "doctor_id"), in_order=True
    )


def by_doctor(rows: DataFrame, _: Sequence[str]) -> DataFrame:
    """Drop rows with a null ``doctor_id`` and hash partition on it, so that a join to doctors needs no reshuffle."""
    return repartition_by_size(rows.filter("doctor_id IS NOT NULL"), "doctor_id")
