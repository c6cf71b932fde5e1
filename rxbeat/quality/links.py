"""Referential integrity checks. A null foreign key is never treated as an orphan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.measures import lookup
from rxbeat.operators.combine import broadcast_if_small, union_by_name
from rxbeat.operators.profiling import value_counts
from rxbeat.sources.schema import (
    CODE_LIST_FOREIGN_KEYS,
    TABLES,
    Link,
    Table,
    get_foreign_keys,
)
from rxbeat.sources.scratch import stage
from rxbeat.sources.star import Source, open_star


def join_parents(
    df: DataFrame, links: Iterable[Link], read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Left join each foreign key to its parent, preserving row count, to add the columns ``is_orphan`` needs."""
    for fk in links:
        parent_keys = read_parent(fk.parent).selectExpr(
            f"{fk.parent_column} AS _parent_{fk.column}"
        )
        if fk.parent_column != fk.parent.key:
            # Non-key parent columns have low cardinality, so a shuffle join would use only a few tasks.
            parent_keys = broadcast_if_small(parent_keys.distinct())
        df = df.join(parent_keys, F.expr(f"{fk.column} = _parent_{fk.column}"), "left")
    return df


def is_orphan(link: Link) -> str:
    """Return a SQL predicate that is true when a non-null foreign key has no matching parent."""
    return f"{link.column} IS NOT NULL AND _parent_{link.column} IS NULL"


def without_parent(
    keys: DataFrame, links: Iterable[Link], read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the rows whose ``value`` is null or missing from the parent table of their ``column_name``.

    Assumes a column name identifies the same foreign key in every table that has it.
    """
    parent_keys = union_by_name(
        read(fk.parent).selectExpr(
            f"'{fk.column}' AS column_name", f"string({fk.parent_column}) AS value"
        )
        for fk in dict.fromkeys(links)
    )
    return keys.join(parent_keys, ["column_name", "value"], "left_anti")


def find_orphan_keys(
    links: Mapping[Table, Sequence[Link]], read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Build the ``orphan_keys`` report for the given foreign keys of each table."""
    key_counts = union_by_name(
        value_counts(read(table), [fk.column for fk in table_fks]).withColumn(
            "table_name", F.lit(table.name)
        )
        for table, table_fks in links.items()
    )
    all_fks = [fk for table_fks in links.values() for fk in table_fks]
    return without_parent(key_counts.dropna(subset="value"), all_fks, read).select(
        "table_name",
        "column_name",
        F.col("value").alias("missing_key"),
        lookup("column_name", {fk.column: fk.parent.name for fk in all_fks}).alias(
            "parent_table"
        ),
        F.col("rows").alias("orphan_rows"),
    )


def join_parents_by_distinct_keys(
    df: DataFrame,
    table: Table,
    links: Sequence[Link],
    read: Callable[[Table], DataFrame],
) -> DataFrame:
    """Like ``join_parents``, for when ``table`` is too large to shuffle once per foreign key.

    Only distinct keys are joined to the parents. ``df`` is then joined to the orphan keys, which are usually few.
    """
    orphans = stage(find_orphan_keys({table: links}, read))
    for fk in links:
        join_key = F.col(fk.column)
        parent_column = f"_parent_{fk.column}"
        missing_keys = orphans.filter(F.col("column_name") == fk.column)
        missing_keys = missing_keys.select(
            F.col("missing_key").try_cast(table.columns[fk.column]).alias(parent_column)
        )
        df = df.join(
            broadcast_if_small(missing_keys), join_key == F.col(parent_column), "left"
        )
        df = df.withColumn(
            parent_column, F.when(F.col(parent_column).isNull(), join_key)
        )
    return df


def orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report every orphan foreign key value with its raw row count, so it can be fixed upstream.

    Each table is scanned once and reduced to its distinct keys before the join to its parents. In a
    normalised dump, the foreign keys of the code lists are checked too.
    """
    star = open_star(spark, source)
    orphans = find_orphan_keys(
        {table: get_foreign_keys(table) for table in TABLES if get_foreign_keys(table)},
        star.raw,
    )
    return (
        orphans.unionByName(find_orphan_keys(CODE_LIST_FOREIGN_KEYS, star.dumped))
        if star.dumped
        else orphans
    )
