"""Clean raw tables: cast master data types, and validate and deduplicate facts by grain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.parsing import parse_date, parse_boolean
from rxbeat.operators.layout import Layout, by_grain
from rxbeat.sources.schema import Table


def has_valid_measures(fact: Table) -> Column:
    """Return true when no measure is null or negative. The result is never null, so it is safe to negate."""
    return reduce(
        and_, (F.col(name).isNotNull() & (F.col(name) >= 0) for name in fact.measures)
    )


def deduplicate_by_grain(
    df: DataFrame,
    grain: Sequence[str],
    id_col: str,
    *,
    latest: bool = False,
    layout: Layout = by_grain,
) -> DataFrame:
    """Keep the row with the lowest id per grain, or the highest if ``latest``. Null grain values compare equal.

    Rows sharing an id must be exact duplicates. Uses an aggregation rather than a window: duplicates
    take no extra memory, no sort is needed, and columns that the caller never uses are pruned.
    """
    id_agg, value_agg = (F.max, F.max_by) if latest else (F.min, F.min_by)
    value_exprs = [
        value_agg(name, id_col).alias(name)
        for name in df.columns
        if name not in (id_col, *grain)
    ]
    return (
        layout(df, grain)
        .groupBy(*grain)
        .agg(id_agg(id_col).alias(id_col), *value_exprs)
        .select(*df.columns)
    )


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    return df.fillna(dict(table.defaults)) if table.defaults else df


def clean_table(df: DataFrame, table: Table, layout: Layout = by_grain) -> DataFrame:
    """Clean a raw table. Dimensions keep every row, and no row is dropped for having an unknown key.

    Invalid fact rows are filtered out before deduplication, so a correction replaces an invalid
    record while a restatement of a valid one is ignored.
    """
    if table.is_fact:
        return deduplicate_by_grain(
            df.filter(has_valid_measures(table)), table.grain, table.key, layout=layout
        )
    parsed_cols = {name: parse_boolean(F.col(name)) for name in table.flags}
    parsed_cols |= {name: parse_date(F.col(name)) for name in table.dates}
    return with_defaults(df.withColumns(parsed_cols) if parsed_cols else df, table)
