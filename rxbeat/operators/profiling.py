"""Compute row counts across tables and value counts across columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampType

from rxbeat.operators.combine import explode_records, union_by_name


def count_rows(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return one row per ``table_name`` with its row count in ``count_col``. All tables are counted in one stage."""
    tagged_df = union_by_name(
        df.selectExpr(f"{i} AS tag") for i, df in enumerate(tables.values())
    )
    counts = tagged_df.selectExpr(
        *(f"count_if(tag = {i}) AS rows_{i}" for i in range(len(tables)))
    )
    return explode_records(
        counts,
        ({"table_name": name, count_col: counts[i]} for i, name in enumerate(tables)),
    )


def aggregate_by_value(
    df: DataFrame, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by ``column_name`` and distinct ``value`` (cast to string, including null).

    Values are grouped in their native types and partially aggregated before the shuffle, which avoids skew.
    """
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in columns
    )
    string_casts = ", ".join(f"string({name})" for name in columns)
    keys = [F.col(name) for name in columns]
    grouped = df.groupingSets([[key] for key in keys], *keys)
    agg_df = grouped.agg(
        F.expr(f"CASE {when_clauses} END AS column_name"),
        *(measures[m].alias(m) for m in measures),
    )
    return agg_df.selectExpr(
        "column_name", f"coalesce({string_casts}) AS value", *measures
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each ``column_name`` and distinct ``value``."""
    return aggregate_by_value(df, columns, rows=F.count("*"))


def _integer_encoding_sql(name: str, data_type: DataType) -> str | None:
    """Return SQL that losslessly encodes a column as integers, or None if its type is unsupported."""
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return f"bigint({name} * {10**data_type.scale})"
    if isinstance(data_type, TimestampType):
        return f"unix_micros({name})"
    return f"bigint({name})" if isinstance(data_type, IntegralType) else None


def count_distinct_by_bucket(df: DataFrame, text_cols: Collection[str]) -> DataFrame:
    """Count ``rows`` and exact ``distinct`` values for each ``column_name`` and value bucket.

    Each bucket is a bitmap of 64 consecutive integers, so ids and amounts shuffle far fewer rows. Values of other
    types, and those in ``text_cols``, each get a bucket keyed by ``text``. The null bucket has a distinct count of 0.
    """
    stack_args = []
    for i, field in enumerate(df.schema):
        int_sql = (
            None
            if field.name in text_cols
            else _integer_encoding_sql(field.name, field.dataType)
        )
        stack_args.append(
            f"{i}, {int_sql}, string(NULL)"
            if int_sql
            else f"{i}, bigint(NULL), string({field.name})"
        )
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, number, text)"
    )
    buckets = unpivoted_df.groupBy("place", F.shiftright("number", 6), "text").agg(
        F.count("*").alias("rows"),
        F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"),
    )
    distinct_count = F.coalesce(
        F.bit_count("bits"), F.col("text").isNotNull().cast("int")
    ).alias("distinct")
    return buckets.select(
        F.lit(df.columns)[F.col("place")].alias("column_name"),
        "text",
        "rows",
        distinct_count,
    )
