"""Helpers for combining DataFrames without join fan-out."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# About 100 MB as a hash table, for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2**20


def quote_columns(names: Iterable[str]) -> list[Column]:
    """Return quoted column references, so that names may contain dots and backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python records. Unlike ``createDataFrame``, this starts no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def explode_records(
    df: DataFrame,
    records: Iterable[Mapping[str, object]],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per record. A record maps output names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return df.select(*keep_cols, F.inline(F.array(*structs)))


def with_totals(
    df: DataFrame, on: str | Sequence[str], *totals_dfs: DataFrame
) -> DataFrame:
    """Left join DataFrames already aggregated by ``on``, filling missing measures with 0."""
    keys = [on] if isinstance(on, str) else list(on)
    for totals_df in totals_dfs:
        df = df.join(totals_df, keys, "left").fillna(
            0, [name for name in totals_df.columns if name not in keys]
        )
    return df


def with_scalars(df: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Append the columns of single-row DataFrames using scalar subqueries, which fail on more than one row."""
    subqueries = {
        f"_scalars_{i}": row.select(F.struct(*row.columns)).scalar()
        for i, row in enumerate(single_row_dfs)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small. Otherwise Spark uses a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_stats(
    df: DataFrame, within: Sequence[str], **stats: Column
) -> DataFrame:
    """Append group aggregates to each row, or global aggregates if ``within`` is empty.

    A window would send a whole group to one task. This partially aggregates before the shuffle, and Spark
    splits skewed partitions when joining back. ``df`` is read twice, so pin it if it is expensive to compute.
    """
    stats_df = df.groupBy(*within).agg(
        *(expr.alias(name) for name, expr in stats.items())
    )
    return (
        join_null_safe(df, stats_df, within, "left")
        if within
        else with_scalars(df, stats_df)
    )
