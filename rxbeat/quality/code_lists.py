"""Validate the code lists of a normalised dump. Denormalising them into the star schema hides their violations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_or_zero
from rxbeat.operators.combine import create_literal_df, union_by_name
from rxbeat.quality.constraints import count_constraint_violations
from rxbeat.quality.links import find_orphan_keys
from rxbeat.sources.schema import (
    CODE_LIST_FOREIGN_KEYS,
    CODE_LISTS,
    MANAGER,
    REGION,
    Table,
)
from rxbeat.sources.star import Source, open_star


def _find_manager_region_mismatches(read: Callable[[Table], DataFrame]) -> DataFrame:
    """Return one row per region whose manager exists but is not assigned to that region."""
    managers = read(MANAGER)
    mismatches = (
        read(REGION)
        .join(managers, "rm_id", "left_semi")
        .join(managers, ["rm_id", "region_id"], "left_anti")
    )
    labels = (
        f"'{REGION.name}' AS table_name",
        "'mutual' AS rule_kind",
        "'rm_id' AS column_name",
    )
    return mismatches.selectExpr(*labels, "1L AS violations")


def check_code_lists(read: Callable[[Table], DataFrame]) -> DataFrame:
    """Build the ``code_list_checks`` report, using ``read`` to load each code list and table from the dump."""
    key_columns = ["table_name", "rule_kind", "column_name"]
    fk_checks = [
        (table.name, "link", fk.column)
        for table, fks in CODE_LIST_FOREIGN_KEYS.items()
        for fk in fks
    ]
    records = [
        dict(zip(key_columns, values, strict=True))
        for values in [*fk_checks, (REGION.name, "mutual", "rm_id")]
    ]
    orphans = find_orphan_keys(CODE_LIST_FOREIGN_KEYS, read).withColumn(
        "rule_kind", F.lit("link")
    )
    result_dfs = [
        *(count_constraint_violations(read(table), table) for table in CODE_LISTS),
        orphans.withColumnRenamed("orphan_rows", "violations"),
        _find_manager_region_mismatches(read),
        create_literal_df(
            orphans.sparkSession,
            records,
            ", ".join(f"{name} string" for name in key_columns),
        ),
    ]
    checks = (
        union_by_name(result_dfs)
        .groupBy(*key_columns)
        .agg(sum_or_zero("violations").alias("violations"))
    )
    return checks.withColumn("passed", F.col("violations") == 0)


def code_list_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the violation count of every check on a dump's zones, managers, areas and competitor brands.

    The rules cover ``unique`` IDs, zone names and area names, ``required`` values, value ``range``, referential
    integrity to and from each code list (``link``), and regions and managers referencing each other (``mutual``).
    """
    star = open_star(spark, source)
    if not star.dumped:
        raise ValueError("only a normalised CSV dump has code lists")
    return check_code_lists(star.dumped)
