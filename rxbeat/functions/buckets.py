"""Compute deciles and quartiles from row positions, avoiding an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import integer_divide


def ntile_bucket(num_buckets: int) -> Column:
    """Compute SQL NTILE from ``position`` and ``group_size``. Bucket sizes differ by at most one, largest first."""
    index = F.col("position") - 1
    group_size = F.col("group_size")
    base_size = integer_divide(group_size, num_buckets)
    remainder = group_size % num_buckets
    in_large_bucket = index < remainder * (base_size + 1)
    bucket = F.when(in_large_bucket, integer_divide(index, base_size + 1)).otherwise(
        integer_divide(index - remainder, base_size)
    )
    return (bucket + 1).cast("int")


def quantile_bucket(num_buckets: int) -> Column:
    """Bucket rows by interpolated quantiles of ``position``. Rows on a boundary go to the lower bucket."""
    index = F.col("position") - 1
    max_index = F.col("group_size") - 1
    return F.greatest(
        integer_divide(index * num_buckets + max_index - 1, max_index), F.lit(1)
    ).cast("int")
