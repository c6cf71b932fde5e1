"""Render a job's published tables as a Markdown summary for readers who do not query them directly."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import functions as F

from rxbeat.sources.store import Release

ROWS_PER_SECTION = 40


class Section(NamedTuple):
    """A filtered, sorted view of a published table. Prefix an ``order`` column with ``-`` to sort descending."""

    table: str
    title: str
    order: tuple[str, ...] = ()
    where: str = "true"


SECTIONS = (
    Section("quality_checks", "Failed checks", ("category", "name"), "NOT passed"),
    Section("quality_checks", "Passed checks", ("category", "name"), "passed"),
    Section("row_counts", "Rows per table", ("table_name",)),
    Section("headline", "Headline"),
    Section("revenue_trend", "Monthly revenue", ("-month_id",)),
    Section(
        "brand_growth", "Best and worst brand", ("-yoy_pct",), "is_best OR is_worst"
    ),
    Section("lifecycle_revenue", "Revenue by lifecycle stage", ("-month_id",)),
    Section("effort_correlation", "What calls follow", ("basis",)),
    Section("diminishing_returns", "Returns by call decile", ("call_decile",)),
    Section(
        "territory_coverage",
        "Under-served territories",
        ("-total_panel", "territory_id"),
        "underserved",
    ),
    Section("channel_roi", "Return by channel", ("-spend", "channel")),
    Section(
        "share_trend", "Share under competitive pressure", ("-month_id",), "pressured"
    ),
    Section("opportunity_register", "Opportunity register", ("-value_cr", "lever")),
    Section("market_by_area", "Markets", ("-market_size_cr", "ta_name")),
    Section("region_quadrant", "Regions by white space", ("white_space_rank",)),
    Section("product_matrix", "Largest brands", ("-ttm_revenue", "product_id")),
    Section(
        "channel_reallocation",
        "National channel mix",
        ("-spend", "channel"),
        "scope_region_id IS NULL",
    ),
    Section("revenue_forecast", "Revenue forecast", ("horizon",)),
    Section("field_plan_summary", "Field plan"),
    Section("priority_tier_summary", "Priority tiers", ("priority_tier",)),
    Section(
        "territory_plan",
        "Vacancies to fill",
        ("-white_space_cr", "territory_id"),
        "action = 'deploy'",
    ),
    Section(
        "territory_plan",
        "Territories to reinforce",
        ("-white_space_cr", "territory_id"),
        "action = 'reinforce'",
    ),
    Section(
        "territory_plan",
        "Territories to trim",
        ("-calls_per_doctor", "territory_id"),
        "action = 'trim'",
    ),
    Section(
        "rep_incentives_summary", "Largest bonuses", ("-incentive_bonus", "rep_id")
    ),
    Section("load_log", "Latest deliveries", ("-arrival_month",)),
    Section("feed_quality", "Latest days of the feed", ("-received_date",)),
)


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return "yes" if value else "no"
    if isinstance(value, float | Decimal):
        return f"{value:,.2f}"
    return " ".join(str(value).split()).replace("|", "\\|")


def _format_markdown_table(
    header: Sequence[str], rows: Iterable[Sequence[object]]
) -> str:
    return "\n".join(
        f"| {' | '.join(map(_format_cell, row))} |"
        for row in (header, ["---"] * len(header), *rows)
    )


def _render_section_body(release: Release, section: Section, limit: int) -> str:
    df = release.read(section.table).filter(section.where)
    if not section.order:
        return _format_markdown_table(
            ("measure", "value"), zip(df.columns, df.first(), strict=True)
        )
    sort_columns = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in section.order
    ]
    rows = df.orderBy(*sort_columns).take(limit + 1)
    if not rows:
        return "None."
    footer = (
        f"\n\nThese are the first {limit}; the rest are in the table `{section.table}`."
        if len(rows) > limit
        else ""
    )
    return _format_markdown_table(df.columns, rows[:limit]) + footer


def render_brief(release: Release, limit: int = ROWS_PER_SECTION) -> str:
    """Render the release's tables listed in ``SECTIONS`` as Markdown, with at most ``limit`` rows per section."""
    sections = [section for section in SECTIONS if section.table in release.tables]
    if not sections:
        raise LookupError(f"{release.folder.root} holds no table to write a brief from")
    parts = [
        f"## {section.title}\n\n{_render_section_body(release, section, limit)}"
        for section in sections
    ]
    return "\n\n".join([f"# {release.folder.root}, release {release.number}", *parts])
