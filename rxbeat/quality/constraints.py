"""Warehouse column constraints. Parquet does not enforce them, so they are evaluated as SQL expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_or_zero
from rxbeat.operators.combine import union_by_name
from rxbeat.sources import schema
from rxbeat.sources.schema import Table
from rxbeat.sources.star import Source, open_star

# Constraints are keyed by the column they are reported under and apply to any table with that column.
DOMAINS = {
    "urbanicity_tier": schema.URBANICITY_TIERS,
    "employment_status": schema.EMPLOYMENT_STATUSES,
    "hospital_type": schema.HOSPITAL_TYPES,
    "lifecycle_stage": schema.LIFECYCLE_STAGES,
    "channel": schema.CHANNELS,
}
BOUNDS = {"cal_quarter": (1, 4), "month_num": (1, 12)}
POSITIVE_COLUMNS = ("monthly_call_target", "unit_price")
NON_NEGATIVE_COLUMNS = (
    "experience_years",
    "bed_count",
    "annual_patient_volume",
    "years_in_practice",
    "patient_panel_size",
    "cost_per_unit",
)
CROSS_COLUMN_CHECKS = {
    "unit_price": "unit_price > cost_per_unit",
    "calls_made": "calls_made <= calls_planned + 2",
    "conversions": "conversions <= leads",
}
MAX_LENGTHS = {
    "doctor_name": 80,
    "rep_name": 80,
    "campaign_name": 80,
    "hospital_name": 100,
}
UNIQUE_COLUMNS = {
    schema.PRODUCT: ("brand_name",),
    schema.REP: ("territory_id",),
    schema.ZONE: ("zone_id", "zone_name"),
    schema.MANAGER: ("rm_id",),
    schema.AREA: ("ta_id", "ta_name"),
    schema.COMPETITOR_PRODUCT: ("competitor_product_id",),
}


@dataclass(frozen=True)
class RowConstraint:
    """A row-level SQL predicate. As in a CHECK constraint, a null result passes."""

    kind: str
    column: str
    condition: str

    @property
    def broken(self) -> str:
        return f"({self.condition}) IS FALSE"


def get_row_constraints(table: Table) -> list[RowConstraint]:
    """Return all row-level constraints for a table."""
    rules = []
    for name in table.columns:
        if name not in table.optional and name not in table.defaults:
            rules.append(RowConstraint("required", name, f"{name} IS NOT NULL"))
        if name in DOMAINS:
            rules.append(
                RowConstraint(
                    "domain", name, f"{name} IN ({', '.join(map(repr, DOMAINS[name]))})"
                )
            )
        if name in BOUNDS:
            low, high = BOUNDS[name]
            rules.append(
                RowConstraint("range", name, f"{name} BETWEEN {low} AND {high}")
            )
        if name in POSITIVE_COLUMNS:
            rules.append(RowConstraint("range", name, f"{name} > 0"))
        if name in NON_NEGATIVE_COLUMNS or name in table.measures:
            rules.append(RowConstraint("range", name, f"{name} >= 0"))
        if name in CROSS_COLUMN_CHECKS and table not in schema.CODE_LISTS:
            rules.append(RowConstraint("cross", name, CROSS_COLUMN_CHECKS[name]))
        if name in MAX_LENGTHS:
            rules.append(
                RowConstraint("length", name, f"length({name}) <= {MAX_LENGTHS[name]}")
            )
    return rules


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count ``violations`` for each constraint on a table, including constraints with none."""
    count_exprs = ", ".join(
        f"('{rule.kind}', '{rule.column}', count_if({rule.broken}))"
        for rule in get_row_constraints(table)
    )
    violations = df.selectExpr(
        f"inline(array({count_exprs})) AS (rule_kind, column_name, violations)"
    )
    for column in UNIQUE_COLUMNS.get(table, ()):
        value_counts = df.dropna(subset=column).groupBy(column).count()
        violations = violations.union(
            value_counts.agg(
                F.lit("unique"), F.lit(column), sum_or_zero(F.col("count") - 1)
            )
        )
    return violations.select(F.lit(table.name).alias("table_name"), "*")


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows that violate each constraint, omitting constraints with no violations.

    A table's row-level constraints are evaluated in one scan. In a normalised dump, the code lists are checked too.
    """
    star = open_star(spark, source)
    violation_dfs = [
        count_constraint_violations(star.raw(table), table) for table in schema.TABLES
    ]
    if star.dumped:
        violation_dfs += [
            count_constraint_violations(star.dumped(table), table)
            for table in schema.CODE_LISTS
        ]
    return union_by_name(violation_dfs).filter("violations > 0")
