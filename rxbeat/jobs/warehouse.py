"""Load the processed tables into the warehouse, enforcing schema constraints, and register the KPI views."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import kpi
from rxbeat.functions.arithmetic import sum_columns
from rxbeat.operators.cleaning import with_defaults
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.layout import bounded_scans, by_month
from rxbeat.operators.profiling import count_rows
from rxbeat.quality.constraints import get_row_constraints
from rxbeat.quality.links import is_orphan, join_parents, join_parents_by_distinct_keys
from rxbeat.session import map_concurrently
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import REP, TABLES, TERRITORY, Link, Table, get_foreign_keys
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft

logger = logging.getLogger(__name__)

KPI_VIEWS = (
    kpi.period_flags,
    kpi.rx_enriched,
    kpi.doctor_kpi,
    kpi.territory_kpi,
    kpi.product_performance,
    kpi.region_market_share,
    kpi.marketing_roi,
    kpi.monthly_portfolio,
)


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}_rejected"


def get_enforced_foreign_keys(table: Table) -> list[Link]:
    """Return the table's foreign keys, except territory to rep, which would create a dependency cycle."""
    return [
        fk for fk in get_foreign_keys(table) if (table, fk.parent) != (TERRITORY, REP)
    ]


def iter_dependency_levels() -> Iterator[tuple[Table, ...]]:
    """Yield groups of tables that can be loaded concurrently, in topological order (parents first)."""
    sorter = TopologicalSorter(
        {
            table: {fk.parent for fk in get_enforced_foreign_keys(table)}
            for table in TABLES
        }
    )
    sorter.prepare()
    while sorter.is_active():
        level = sorter.get_ready()
        yield level
        sorter.done(*level)


def _join_loaded_parents(draft: Draft, table: Table, star: Star) -> DataFrame:
    def read_table(other: Table) -> DataFrame:
        return star.raw(table) if other is table else draft.read(other.name)

    df = with_defaults(star.table(table, layout=by_month), table)
    foreign_keys = get_enforced_foreign_keys(table)
    return (
        join_parents_by_distinct_keys(df, table, foreign_keys, read_table)
        if table.is_fact
        else join_parents(df, foreign_keys, read_table)
    )


def _load_table(draft: Draft, table: Table, star: Star) -> None:
    """Route each row to the table or its quarantine table in one pass. Foreign keys must match a loaded parent row."""
    foreign_keys = get_enforced_foreign_keys(table)
    columns = list(table.columns)
    violations = {
        f"{rule.kind}:{rule.column}": rule.broken for rule in get_row_constraints(table)
    }
    violations |= {f"link:{fk.column}": is_orphan(fk) for fk in foreign_keys}
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)" for reason, condition in violations.items()
    )
    validated_df = _join_loaded_parents(draft, table, star)
    validated_df = validated_df.withColumn(
        "reject_reason", F.expr(f"concat_ws(', ', {reasons_sql})")
    )
    validated_df = validated_df.withColumn("accepted", F.col("reject_reason") == "")
    # Nest rejected rows in the ``record`` struct so that an invalid month cannot create a partition.
    routed_df = validated_df.selectExpr(
        f"if(accepted, '{table.name}', '{quarantine_table_name(table)}') AS destination",
        *(f"if(accepted, {name}, NULL) AS {name}" for name in columns),
        "reject_reason",
        f"if(accepted, NULL, struct({', '.join(columns)})) AS record",
    )
    partition_columns = ["month_id"] if table.is_fact else []
    # Raw facts are already range-partitioned by month during cleaning.
    if partition_columns and star.is_processed and not star.in_month_ranges:
        routed_df = routed_df.hint("rebalance", *partition_columns)
    outputs = {
        table.name: columns,
        quarantine_table_name(table): ["reject_reason", "record"],
    }
    for name in outputs:
        draft.withdraw(name)
    draft.append_several(outputs, routed_df, "destination", partition_columns)


def _reconcile_row_counts(star: Star, draft: Draft) -> DataFrame:
    """Count input and written rows independently, and raise unless input equals loaded plus rejected."""
    readers = {
        "rows_offered": star.table,
        "rows_rejected": lambda table: draft.read(quarantine_table_name(table)),
        "rows_loaded": lambda table: draft.read(table.name),
    }
    partial_counts = union_by_name(
        count_rows({table.name: read(table) for table in TABLES}, name)
        for name, read in readers.items()
    )
    counts = pin(partial_counts.groupBy("table_name").agg(*sum_columns(*readers)))
    if mismatches := counts.filter(
        "rows_offered <> rows_rejected + rows_loaded"
    ).collect():
        raise RuntimeError(
            f"the load does not add up, so nothing is published: {mismatches}"
        )
    return counts


def register_views(spark: SparkSession, source: Source) -> None:
    """Register each cleaned table as a temp view under its own name, and each KPI view as ``vw_<name>``."""
    star = open_star(spark, source)
    for table in TABLES:
        star.table(table).createOrReplaceTempView(table.name)
    for view in KPI_VIEWS:
        view(spark, star).createOrReplaceTempView(f"vw_{view.__name__}")


def warehouse_load(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish the warehouse atomically, register its views, and return the loaded and rejected row counts.

    A row is rejected if it violates a constraint or its parent was not loaded, so rejections cascade
    and enforced foreign keys have no orphans. Rejected rows are written to ``<table>_rejected`` with
    their reasons. Fact tables are partitioned by month.
    """
    star = open_star(spark, source, strict=True)
    draft = Draft(spark, target)
    with bounded_scans(spark):
        for level in iter_dependency_levels():
            map_concurrently(
                spark, lambda table: _load_table(draft, table, star), level
            )
    counts = _reconcile_row_counts(star, draft)
    draft.commit(cleaned=True, in_month_ranges=True)

    warehouse = Star.from_release(draft, star.settings)
    register_views(spark, warehouse)
    lowest_roi_channel = spark.sql(
        "SELECT channel, roi, budget_share_pct FROM vw_marketing_roi ORDER BY roi NULLS LAST"
    ).first()
    logger.info(
        "published the warehouse in %s; weakest channel: %s",
        draft.folder.root,
        lowest_roi_channel,
    )
    return counts
