"""Combine all data quality checks into one report and summarise the results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.measures import lookup
from rxbeat.operators.combine import explode_records, union_by_name
from rxbeat.operators.layout import bounded_scans
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.quality import signals
from rxbeat.quality.structure import as_stored, count_violations
from rxbeat.session import map_concurrently
from rxbeat.sources.schema import FACTS
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star

# Keyed by check name, or by its prefix before the colon.
CHECK_DESCRIPTIONS = {
    "fk": "rows whose key is missing from the parent table",
    "grain": "rows beyond the first of their grain",
    "funnel": "spend rows with more conversions than leads",
    "call_bound": "call rows with more than two calls over plan",
    "non_negative": "prescriptions with negative units or revenue",
    "entity_counts": "doctor, hospital and rep lists that are not of the expected size",
    "null_cells": "null keys and units in prescriptions",
    "revenue_reconciliation": "mean annual revenue in crore",
    "marketing_share": "marketing spend as a percentage of revenue",
    "chases_volume": "calls follow current prescribing more than potential",
    "diminishing": "little-visited doctors return more per call than much-visited ones",
    "has_underserved": "some territories of high potential get few calls per doctor",
    "brands_diverge": "a flat portfolio hides falling and rising brands",
    "spend_skewed": "much of the budget sits in a channel that does not pay back",
    "share_erosion": "share falls under competitive pressure and holds elsewhere",
}


class Signal(NamedTuple):
    """Maps a check to its pass/fail column and metric columns in a single-row signal report."""

    name: str
    verdict: str
    figures: tuple[str, ...]
    target: str


SIGNALS = {
    signals.effort_signal_checks: (
        Signal(
            "chases_volume",
            "chases_volume",
            ("corr_units", "corr_panel"),
            f"corr_units above {signals.MIN_VOLUME_CORRELATION} and {signals.MIN_CORRELATION_LEAD} ahead",
        ),
        Signal(
            "diminishing",
            "diminishing",
            ("low_yield", "high_yield"),
            "low_yield above high_yield",
        ),
        Signal(
            "has_underserved",
            "has_underserved",
            ("underserved",),
            f"{signals.MIN_UNDERSERVED_TERRITORIES} or more",
        ),
    ),
    signals.portfolio_signal_checks: (
        Signal(
            "brands_diverge",
            "brands_diverge",
            ("portfolio_pct", "decline_pct", "growth_pct"),
            f"within {signals.FLAT_PORTFOLIO_PCT}, below {signals.MAX_DECLINE_STAGE_PCT}, "
            f"above {signals.MIN_GROWTH_STAGE_PCT}",
        ),
        Signal(
            "spend_skewed",
            "spend_skewed",
            ("print_roi", "digital_roi", "print_share_pct"),
            f"below {signals.BREAK_EVEN_ROI}, above {signals.GOOD_ROI}, above {signals.MIN_OVERFUNDED_SHARE_PCT}",
        ),
    ),
    signals.share_erosion_check: (
        Signal(
            "share_erosion",
            "passed",
            ("pressured_first", "pressured_last", "rest_first", "rest_last"),
            f"pressured down over {signals.MIN_EROSION_POINTS} points, rest within {signals.MAX_DRIFT_POINTS}",
        ),
    ),
}


def _record(
    name: object, category: str, passed: Column, value: Column, target: object
) -> dict[str, object]:
    return {
        "name": name,
        "category": category,
        "passed": passed,
        "value": value.cast("string"),
        "target": target,
    }


def _structural_records(star: Star) -> DataFrame:
    violations = F.col("violations")
    record = _record(
        F.col("check_name"), "structural", violations == 0, violations, "0"
    )
    return explode_records(count_violations(star, violations=as_stored), [record])


def _plausibility_records(star: Star) -> DataFrame:
    bounds = F.format_string("%s to %s", "lower_bound", "upper_bound")
    record = _record(
        F.col("check_name"),
        "plausibility",
        F.col("passed"),
        F.round("value", 2),
        bounds,
    )
    return explode_records(signals.plausibility_checks(star.spark, star), [record])


def _signal_record(signal: Signal) -> dict[str, object]:
    metrics = F.concat_ws(
        ", ",
        *(F.format_string(f"{name}=%s", F.round(name, 2)) for name in signal.figures),
    )
    return _record(
        signal.name, "planted", F.col(signal.verdict), metrics, signal.target
    )


def quality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run all checks on the cleaned tables and return the measured and expected value of each.

    The categories are structural (blocking checks), plausibility, and planted (commercial
    patterns that the data is expected to show). A failed check does not stop the others.
    """
    star = open_star(spark, source).staged(*FACTS)
    check_groups = [_structural_records, _plausibility_records]
    check_groups += [
        lambda star, report=report: explode_records(
            report(spark, star), map(_signal_record, SIGNALS[report])
        )
        for report in SIGNALS
    ]
    with bounded_scans(spark):
        results = union_by_name(
            map_concurrently(
                spark, lambda run_checks: pin(run_checks(star)), check_groups
            )
        )
    detail = lookup(F.substring_index("name", ":", 1), CHECK_DESCRIPTIONS)
    return results.select(
        "name", "category", "passed", detail.alias("detail"), "value", "target"
    )


def summarise_checks(checks: DataFrame) -> DataFrame:
    """Count passed checks per category. ``fit_to_load`` needs the structural checks to pass; exit code 0 needs all."""
    category_counts = checks.groupBy("category").agg(
        F.count("*").cast("int").alias("checks_total"),
        F.count_if("passed").cast("int").alias("checks_passed"),
    )
    all_passed = F.col("checks_passed") == F.col("checks_total")
    return category_counts.withColumns(
        {
            "fit_to_load": F.min(all_passed | (F.col("category") != "structural")).over(
                unpartitioned_window()
            ),
            "exit_code": F.max((~all_passed).cast("int")).over(unpartitioned_window()),
        }
    )
