"""Commercial measures. Ratios take summed numerators and denominators to avoid averaging averages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import MONEY, Operand, as_column, percent, ratio
from rxbeat.settings import Settings

BREAK_EVEN_ROI = 1
GOOD_ROI = 2
GREEN_COVERAGE_PCT = 85
AMBER_COVERAGE_PCT = 70


def growth_pct(
    current: Operand, previous: Operand, decimals: int | None = None
) -> Column:
    return percent(as_column(current) - as_column(previous), previous, decimals)


def share_pct(
    own_units: Operand, competitor_units: Operand, decimals: int | None = None
) -> Column:
    """Return market share: own units as a percentage of total market units."""
    return percent(
        own_units, as_column(own_units) + as_column(competitor_units), decimals
    )


def gross_margin(units: Operand) -> Column:
    """Return gross margin at list price. Requires the ``unit_price`` and ``cost_per_unit`` columns."""
    return (as_column(units) * (F.col("unit_price") - F.col("cost_per_unit"))).cast(
        MONEY
    )


def roi(
    conversions: Operand,
    spend: Operand,
    settings: Settings,
    decimals: int | None = None,
) -> Column:
    """Return the margin earned per rupee spent, where 1 is break-even."""
    return ratio(conversions, spend, decimals, times=settings.margin_per_conversion)


def roi_status(value: Column) -> Column:
    return (
        F.when(value < BREAK_EVEN_ROI, "critical")
        .when(value > GOOD_ROI, "good")
        .when(value.isNotNull(), "warning")
    )


def coverage_rag(coverage_pct: Column) -> Column:
    """Return the red/amber/green (RAG) status for doctor coverage. Null coverage is red."""
    return (
        F.when(coverage_pct >= GREEN_COVERAGE_PCT, "green")
        .when(coverage_pct >= AMBER_COVERAGE_PCT, "amber")
        .otherwise("red")
    )


def is_under_competitive_pressure(settings: Settings) -> Column:
    """Check whether the row's zone and therapeutic area are both configured as under competitive pressure."""
    return F.col("zone_name").isin(*settings.pressured_zones) & F.col("ta_name").isin(
        *settings.pressured_areas
    )


def clean_panel_size() -> Column:
    """Return the doctor's patient panel size, replacing null and negative values with 0."""
    return F.greatest("patient_panel_size", F.lit(0))


def correlation(x_column: str, y_column: str) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null, or null if either is constant."""
    x, y = F.col(x_column), F.col(y_column)
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return F.when(
        has_variance,
        F.try_divide(
            F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
        ),
    )


def lookup(key: Operand, mapping: Mapping) -> Column:
    """Look up a key in a small mapping, returning null if it is not found."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), as_column(key))
