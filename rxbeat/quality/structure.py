"""Blocking structural checks: data that fails any of them must not be loaded."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_or_zero
from rxbeat.operators.cleaning import has_valid_measures
from rxbeat.operators.combine import create_literal_df, union_by_name
from rxbeat.operators.layout import by_doctor_range
from rxbeat.operators.profiling import aggregate_by_value
from rxbeat.quality.constraints import CROSS_COLUMN_CHECKS
from rxbeat.quality.links import without_parent
from rxbeat.sources.schema import (
    CALLS,
    COMPETITOR_RX,
    DOCTOR,
    HOSPITAL,
    PRESCRIPTIONS,
    REP,
    SPEND,
    Table,
    get_foreign_keys,
)
from rxbeat.sources.star import Source, Star, open_star

# Aggregates row-level violations over the rows that share a grain key.
ViolationCounter = Callable[[Table, Column], Column]

# Foreign keys whose violations block a load. In fact tables, they are all part of the grain.
CHECKED_FOREIGN_KEYS = {
    PRESCRIPTIONS: ("doctor_id", "product_id", "month_id"),
    COMPETITOR_RX: ("doctor_id", "ta_name"),
    CALLS: ("rep_id", "doctor_id"),
    SPEND: ("campaign_id", "region_id"),
    DOCTOR: ("territory_id",),
    REP: ("territory_id",),
}

# Row-level checks, as SQL expressions that count the violations in a row. Null counts as zero.
ROW_CHECKS = {
    SPEND: {"funnel": f"int(NOT {CROSS_COLUMN_CHECKS['conversions']})"},
    CALLS: {"call_bound": f"int(NOT {CROSS_COLUMN_CHECKS['calls_made']})"},
    PRESCRIPTIONS: {
        "non_negative": "int(units_prescribed < 0 OR revenue < 0)",
        "null_cells": " + ".join(
            f"int({name} IS NULL)"
            for name in (*PRESCRIPTIONS.grain, "units_prescribed")
        ),
    },
}


def as_stored(_: Table, violations: Column) -> Column:
    return F.sum(violations)


def after_cleaning(table: Table, violations: Column) -> Column:
    """Count violations left after cleaning, which keeps the valid fact row with the lowest ID per grain key."""
    if not table.is_fact:
        return F.sum(violations)
    return F.min_by(violations, "valid_id")


def _get_check_names(table: Table) -> list[str]:
    grain_checks = [f"grain:{table.name}"] if table.is_fact else []
    return [
        *(f"fk:{table.name}.{column}" for column in CHECKED_FOREIGN_KEYS[table]),
        *grain_checks,
        *ROW_CHECKS.get(table, ()),
    ]


def _apply_row_checks(star: Star, table: Table) -> DataFrame:
    """Read a raw table. For facts, evaluate row checks before repartitioning to avoid shuffling the measures."""
    df = star.raw(table)
    if not table.is_fact:
        return df
    checks = {name: F.expr(sql) for name, sql in ROW_CHECKS.get(table, {}).items()}
    # Staged fact tables have no ID column.
    if table.key in df.columns:
        checks["valid_id"] = F.when(has_valid_measures(table), F.col(table.key))
    return by_doctor_range(df.withColumns(checks), table.grain)


def _count_candidate_violations(
    star: Star, table: Table, counters: Mapping[str, ViolationCounter]
) -> DataFrame:
    """Aggregate counts by grain and then by foreign key, so only distinct keys are joined to parent tables.

    Foreign key counts are violations only if their ``value`` has no parent. Other checks have a null ``value``.
    """
    fk_columns = CHECKED_FOREIGN_KEYS[table]
    row_checks = ROW_CHECKS.get(table, {})
    count_exprs = {
        f"{name}_{column}": counter(
            table, F.col(name) if name in row_checks else F.lit(1)
        )
        for name in ("copies", *row_checks)
        for column, counter in counters.items()
    }
    check_labels = {name: name for name in row_checks}
    if table.is_fact:
        count_exprs |= {
            f"grain_{column}": count_exprs[f"copies_{column}"] - 1
            for column in counters
        }
        check_labels["grain"] = f"grain:{table.name}"
    df = _apply_row_checks(star, table)
    grain_counts = df.groupBy(*table.grain or fk_columns).agg(
        *(count_exprs[name].alias(name) for name in count_exprs)
    )
    key_counts = aggregate_by_value(
        grain_counts, fk_columns, **{name: F.sum(name) for name in count_exprs}
    )

    # Each foreign key covers all rows, so take the other checks from the last one only to avoid double counting.
    fk_count_exprs = [f"if(value IS NULL, 0, copies_{column})" for column in counters]
    records = [[f"'fk:{table.name}.' || column_name", "value", *fk_count_exprs]]
    records += [
        [
            f"'{label}'",
            "string(NULL)",
            *(
                f"if(column_name = '{fk_columns[-1]}', {name}_{column}, 0)"
                for column in counters
            ),
        ]
        for name, label in check_labels.items()
    ]
    stack_args = ", ".join(expr for record in records for expr in record)
    stack_expr = f"stack({len(records)}, {stack_args}) AS (check_name, value, {', '.join(counters)})"
    # Drop zero counts: every key emits them with a null value, which would skew the parent join onto one task.
    return key_counts.selectExpr("column_name", stack_expr).filter(
        " OR ".join(f"{column} <> 0" for column in counters)
    )


def _count_entity_violations(
    star: Star, counters: Mapping[str, ViolationCounter]
) -> DataFrame:
    """Count dimensions with an unexpected row count. Cleaning drops no dimension rows, so all counters agree."""
    settings = star.settings
    expected = {
        DOCTOR: settings.expected_doctors,
        HOSPITAL: settings.expected_hospitals,
        REP: settings.expected_reps,
    }
    size_checks = union_by_name(
        star.raw(table).agg((F.count("*") != size).alias("missed"))
        for table, size in expected.items()
    )
    mismatch_counts = [F.count_if("missed").alias(column) for column in counters]
    return size_checks.agg(F.lit("entity_counts").alias("check_name"), *mismatch_counts)


def count_violations(star: Star, **counters: ViolationCounter) -> DataFrame:
    """Return one row per ``check_name`` with a column per counter. Counters share one shuffle per fact table."""
    foreign_keys = [
        fk
        for table, fk_columns in CHECKED_FOREIGN_KEYS.items()
        for fk in get_foreign_keys(table)
        if fk.column in fk_columns
    ]
    violations = without_parent(
        union_by_name(
            _count_candidate_violations(star, table, counters)
            for table in CHECKED_FOREIGN_KEYS
        ),
        foreign_keys,
        star.raw,
    )
    all_checks = [
        {"check_name": name}
        for table in CHECKED_FOREIGN_KEYS
        for name in _get_check_names(table)
    ]
    by_check = union_by_name(
        [violations, create_literal_df(star.spark, all_checks, "check_name string")]
    ).groupBy("check_name")
    counts = by_check.agg(*(sum_or_zero(column).alias(column) for column in counters))
    return union_by_name([counts, _count_entity_violations(star, counters)])


def structural_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run twenty checks on foreign keys, grain, business rules, entity counts and nulls, before and after cleaning.

    A check passes if no violations remain after cleaning; any that remain must be fixed upstream.
    """
    counts = count_violations(
        open_star(spark, source), raw_violations=as_stored, violations=after_cleaning
    )
    return counts.withColumn("passed", F.col("violations") == 0)
