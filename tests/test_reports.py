"""Test reports against hand-calculated results on small datasets."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rxbeat import Release, Settings, Star
from rxbeat.analytics import (
    brands,
    coverage,
    cubes,
    kpi,
    market,
    marketing,
    reps,
    slicer,
    targeting,
    trends,
)
from rxbeat.jobs.dashboard import doctor_drillthrough
from rxbeat.jobs.incentives import rep_incentives
from rxbeat.plans import calls, opportunity, scoring, segments
from rxbeat.quality import signals
from rxbeat.quality.constraints import constraint_violations
from rxbeat.quality.structure import structural_checks
from tests.compare import collect_by_key
from tests.factory import calendar


def make_sales_rows(*revenues):
    """Build one prescription row per revenue value, with doctor IDs starting at 1."""
    return [
        {"doctor_id": doctor, "revenue": revenue}
        for doctor, revenue in enumerate(revenues, start=1)
    ]


def test_doctor_kpi_avoids_join_fan_out_between_calls_and_prescriptions(
    spark, extracts
):
    folder = extracts(
        dim_doctor=[{}, {}, {}, {"territory_id": 99}],
        fact_prescriptions=[
            {"month_id": 202606, "units_prescribed": 200},
            {"month_id": 202507, "units_prescribed": 1},
            {"month_id": 202506, "units_prescribed": 999},
            {"month_id": 202607, "units_prescribed": 999},
            {"doctor_id": 2, "units_prescribed": 5},
        ],
        fact_sales_calls=[
            *({"rep_id": rep, "calls_made": 50} for rep in (1, 2, 3, None)),
            {"doctor_id": 3},
        ],
    )
    actual = collect_by_key(
        kpi.doctor_kpi(spark, folder),
        "doctor_id",
        "ttm_units",
        "ttm_calls",
        "rx_per_call",
    )
    assert actual == {1: (201, 200, 1.01), 2: (5, 0, None), 3: (0, 1, None)}


def test_territory_kpi_includes_vacant_and_empty_territories(spark, extracts):
    folder = extracts(
        dim_territory=[{}, {"rep_id": None}, {"rep_id": 99}],
        dim_sales_rep=[{"employment_status": None}],
        dim_doctor=[{}, {}, {}, {"territory_id": 2}],
        fact_sales_calls=[{"month_id": 190001}, {"doctor_id": 4, "calls_made": 0}],
    )
    actual = collect_by_key(
        kpi.territory_kpi(spark, folder),
        "territory_id",
        "rep_id",
        "employment_status",
        "coverage_pct",
    )
    assert actual == {
        1: (1, "Active", 33.3),
        2: (None, None, 0.0),
        3: (None, None, None),
    }


def test_top_doctors_ranks_within_region_and_keeps_ties(spark, extracts):
    folder = extracts(
        dim_region=[{}, {}],
        dim_territory=[{}, {"region_id": 2}],
        dim_doctor=[{}, *[{"territory_id": 2}] * 4],
        fact_prescriptions=make_sales_rows(900, 50, 70, 50, 10),
    )
    regional_df = targeting.top_doctors(spark, folder, region_id=2, limit=2)
    assert collect_by_key(regional_df, "doctor_id", "rank_in_scope", "decile") == {
        3: (1, 1),
        2: (2, 2),
        4: (2, 3),
    }
    national_df = targeting.top_doctors_in(spark, folder, limit=2)
    assert collect_by_key(
        national_df, "doctor_id", "scope_region_id", "rank_in_scope"
    ) == {1: (None, 1), 3: (None, 2)}


def test_cumulative_share_includes_tied_doctors_beyond_the_limit(spark, extracts):
    folder = extracts(
        dim_doctor=[{}] * 4, fact_prescriptions=make_sales_rows(50, 20, 20, 10)
    )
    assert collect_by_key(
        targeting.top_prescribers(spark, folder, limit=2), "doctor_id", "cumulative_pct"
    ) == {1: 50, 2: 90}


def test_default_and_strict_moving_averages_differ_around_missing_month(
    spark, extracts
):
    revenue_cr = {202602: 3, 202604: 6, 202605: 9, 202606: 3}
    folder = extracts(
        dim_month=calendar(closed=5),
        fact_prescriptions=[
            {"month_id": month, "revenue": amount * 10**7}
            for month, amount in revenue_cr.items()
        ],
    )
    momentum = trends.portfolio_momentum(spark, folder)
    assert collect_by_key(
        momentum, "month_id", "mom_growth_pct", "rev_cr_ma3", "rev_cr_ma3_strict"
    ) == {
        202602: (None, 3, None),
        202603: (-100, 1.5, None),
        202604: (None, 3, None),
        202605: (50, 5, None),
        202606: (-66.7, 6, 6),
    }


def test_reach_depth_and_price_multiply_to_revenue_growth(spark, extracts):
    folder = extracts(
        dim_doctor=[{}, {}],
        fact_prescriptions=[
            {"month_id": 202501, "units_prescribed": 10, "revenue": 100},
            {"units_prescribed": 20, "revenue": 100},
            {"doctor_id": 2, "units_prescribed": 40, "revenue": 200},
        ],
    )
    ratio_columns = ["reach_ratio", "depth_ratio", "price_ratio", "revenue_ratio"]
    actual = collect_by_key(
        brands.growth_drivers(spark, folder), "product_id", *ratio_columns
    )
    assert actual == dict.fromkeys([1, None], (2, 3, 0.5, 3))


def test_drilldown_counts_distinct_prescribers_at_each_rollup_level(spark, extracts):
    folder = extracts(
        dim_product=[{}, {}],
        fact_prescriptions=[
            {},
            {"product_id": 2},
            {"month_id": 202506},
            {"doctor_id": 2},
            {"doctor_id": None},
        ],
    )
    totals = cubes.product_calendar_drilldown(spark, folder).where(
        "ta_name IS NULL AND cal_quarter IS NULL"
    )
    assert collect_by_key(totals, "cal_year", "units", "prescribers") == {
        None: (5, 2),
        2025: (1, 1),
        2026: (4, 2),
    }


def test_conversion_excludes_prescriptions_before_first_call(spark, extracts):
    folder = extracts(
        fact_sales_calls=[
            {"doctor_id": doctor, "month_id": 202603} for doctor in (1, 2, 3, 4)
        ],
        fact_prescriptions=[
            {"doctor_id": 1, "month_id": 202602},
            {"doctor_id": 2, "month_id": 202603},
            {"doctor_id": 3, "month_id": 202604, "units_prescribed": 0},
        ],
    )
    assert reps.call_to_rx_conversion(spark, folder).collect() == [(1, 4, 1, 25.0)]


def test_budget_reallocation_requires_all_three_channels(spark, extracts):
    channels = ["Print & Conferences", "Digital & CME", "KOL Engagement"]
    folder = extracts(
        dim_campaign=[{"channel": channel} for channel in channels],
        fact_marketing_spend=[
            {"campaign_id": 1, "spend": 60},
            {"campaign_id": 2, "spend": 20},
            {"campaign_id": 3, "spend": 20, "region_id": 99},
        ],
    )
    channel_mix = marketing.channel_reallocation(spark, folder)
    national_df, regional_df = (
        channel_mix.where(f"scope_region_id <=> {scope}") for scope in ("NULL", 1)
    )
    assert collect_by_key(
        national_df, "channel", "recommended_share_pct"
    ) == pytest.approx(dict(zip(channels, (30, 38, 32))))
    assert collect_by_key(
        regional_df, "channel", "recommended_share_pct"
    ) == pytest.approx(dict(zip(channels, (75, 25))))


def test_revenue_exactly_at_threshold_earns_lower_bonus_rate(spark, extracts):
    folder = extracts(
        dim_sales_rep=[{}] * 4,
        dim_territory=[{"rep_id": n} for n in (1, 2, 3, 4)],
        dim_doctor=[{"territory_id": n} for n in (1, 2, 3, 4)],
        fact_prescriptions=make_sales_rows(200_000, 200_000.01, 500_000, 500_000.01),
    )
    bonuses = collect_by_key(rep_incentives(spark, folder), "rep_id", "incentive_bonus")
    assert bonuses == {
        1: 0,
        2: Decimal("4000.0002"),
        3: 10_000,
        4: Decimal("25000.0005"),
    }


def test_white_space_is_half_the_gap_to_the_upper_quartile_of_peers(spark, extracts):
    folder = extracts(
        dim_doctor=[
            *({"patient_panel_size": panel} for panel in (1000, 100, 10, 10, 10)),
            {"patient_panel_size": -1},
        ],
        fact_prescriptions=make_sales_rows(0, 100, 20, 30, 40, 500),
    )
    actual = collect_by_key(
        segments.doctor_segments(spark, folder),
        "doctor_id",
        "white_space_value",
        "action",
    )
    assert actual[1] == (1500, "Increase")
    assert [actual[doctor][0] for doctor in (2, 3, 4, 5, 6)] == [100, 5, 0, 0, 0]


def test_share_recapture_uses_configured_fraction(spark, extracts):
    folder = extracts(
        dim_product=[{}, {"ta_name": "Oncology"}],
        fact_prescriptions=[
            {"units_prescribed": 20, "revenue": 2e7},
            {"product_id": 2, "units_prescribed": 60},
        ],
        fact_competitor_rx=[
            {"competitor_units": 80},
            {"ta_name": "Oncology", "competitor_units": 40},
        ],
    )
    assert opportunity.share_recapture(spark, folder).first() == pytest.approx(
        (20, 60, 40, 20, 1e6, 2)
    )
    full_recapture_star = Star.open(spark, folder, Settings(recaptured_fraction=1))
    assert opportunity.share_recapture(
        spark, full_recapture_star
    ).first().recapture_cr == pytest.approx(4)


def test_call_plan_preserves_total_calls_per_territory(spark, awkward):
    territories = calls.call_plan(spark, awkward).toPandas().groupby("territory_id")
    assert list(territories.planned_calls.sum()) == pytest.approx(
        list(territories.current_calls.sum())
    )


@pytest.mark.parametrize(
    ("spend", "passed"),
    [("0.20", False), ("0.21", True), ("0.42", True), ("0.43", False)],
)
def test_plausibility_bounds_are_inclusive(spark, extracts, spend, passed):
    folder = extracts(
        fact_prescriptions=make_sales_rows("3.50"),
        fact_marketing_spend=[{"spend": spend}],
    )
    assert (
        collect_by_key(
            signals.plausibility_checks(spark, folder), "check_name", "passed"
        )["marketing_share"]
        is passed
    )


def test_reports_violations_for_each_constraint_type(spark, extracts):
    # Synthetic rows, each built to violate one rule. The second doctor's name is 320 bytes but valid at 80 characters.
    folder = extracts(
        dim_product=[{"unit_price": 4}, {"lifecycle_stage": "mature"}],
        dim_doctor=[
            {"doctor_name": "x" * 81},
            {"doctor_name": "𝒱" * 80},
            {"specialty": None},
            {"kol_flag": None},
        ],
        fact_sales_calls=[{"call_id": 1, "samples_dropped": -1}] * 2,
    )
    assert collect_by_key(
        constraint_violations(spark, folder), "rule_kind", "column_name", "violations"
    ) == {
        "cross": ("unit_price", 1),
        "domain": ("lifecycle_stage", 1),
        "unique": ("brand_name", 1),
        "length": ("doctor_name", 1),
        "required": ("specialty", 1),
        "range": ("samples_dropped", 2),
    }


def test_cleaning_removes_duplicates_and_negatives_but_keeps_orphans(spark, extracts):
    folder = extracts(
        fact_prescriptions=[
            {},
            {},
            {"doctor_id": 99},
            {"month_id": 202601, "revenue": -1},
        ]
    )
    star = Star.open(
        spark,
        folder,
        Settings(expected_doctors=1, expected_hospitals=1, expected_reps=1),
    )
    assert collect_by_key(
        structural_checks(spark, star).where("raw_violations > 0"),
        "check_name",
        "violations",
    ) == {
        "grain:fact_prescriptions": 0,
        "non_negative": 0,
        "fk:fact_prescriptions.doctor_id": 1,
    }


@pytest.fixture
def five_doctors(extracts):
    """Create extracts for five doctors with panel sizes of 100 to 500.

    Revenue per patient is 10, 10, 5, 0 and 2 rupees, giving white space values of 0, 0, 750, 2000 and 2000.
    """
    return extracts(
        dim_product=[{}, {}],
        dim_territory=[
            {"urbanicity_tier": "Tier-2", "rep_id": None},
            {"urbanicity_tier": "Metro"},
        ],
        dim_sales_rep=[{"monthly_call_target": 2}],
        dim_doctor=[
            {"patient_panel_size": 100 * n, "territory_id": 1 + (n > 2)}
            for n in range(1, 6)
        ],
        fact_prescriptions=[
            *make_sales_rows(1000, 2000, 1500, 0, 600),
            {"doctor_id": 5, "product_id": 2, "revenue": 300},
            {"doctor_id": 5, "product_id": 99, "revenue": 100},
            {"doctor_id": 1, "revenue": 3000, "month_id": 202506},
        ],
        fact_competitor_rx=[{"doctor_id": 2, "competitor_units": 3}, {"doctor_id": 4}],
        fact_sales_calls=[
            {"doctor_id": 1, "calls_made": 4},
            {"doctor_id": 3, "calls_made": 10},
        ],
    )


def test_opportunity_score_is_weighted_sum_of_five_percentile_ranks(
    spark, five_doctors
):
    assert sorted(scoring.opportunity_score(spark, five_doctors).collect()) == [
        (1, 0, 0, 0, 0, 0, 0, "P3"),
        (2, 25, 0, 100, 0, 100, 32.5, "P3"),
        (3, 50, 50, 75, 50, 0, 48.75, "P3"),
        (4, 75, 75, 25, 50, 75, 63.75, "P2"),
        (5, 100, 75, 50, 50, 0, 67.5, "P1"),
    ]


def test_territory_plan_staffs_vacant_and_reinforces_underserved_territories(
    spark, five_doctors
):
    # Territory 2's 10 calls are redistributed in the ratio 3:9:18, which reallocates 9 of them.
    assert sorted(calls.territory_plan(spark, five_doctors).collect()) == [
        (1, 2, 0, 2, 6, 2, 0, True, None, "deploy"),
        (
            2,
            3,
            1,
            pytest.approx(10 / 3),
            30,
            9,
            pytest.approx(4750 / 1e7),
            False,
            30 / 24,
            "reinforce",
        ),
    ]


def test_doctor_drillthrough_has_total_row_and_one_row_per_known_brand(
    spark, five_doctors, tmp_path
):
    actual = doctor_drillthrough(
        spark,
        five_doctors,
        tmp_path,
        region_id=1,
        segment_name="Hidden Gems",
        product_id=2,
    )
    doctor_attributes = (
        "doctor_name",
        "specialty",
        2,
        1,
        "High",
        "Low",
        "Hidden Gems",
        "Increase",
        67.5,
        "P1",
    )
    assert actual.collect() == [(5, 2, *doctor_attributes, 300, 0, 6, 2000)]
    detail_df = Release(spark, tmp_path).read("doctor_detail")
    assert collect_by_key(
        detail_df.where("doctor_id = 5"), "product_id", "ttm_revenue"
    ) == {None: 1000, 1: 600, 2: 300}
    assert detail_df.count() == 11


def test_scorecard_ranks_only_active_reps_and_ties_share_a_percentile(spark, extracts):
    folder = extracts(
        dim_sales_rep=[
            {"employment_status": status}
            for status in ("Active", None, "Active", "Active", "On-Leave")
        ],
        dim_territory=[{"rep_id": rep} for rep in range(1, 6)],
        dim_doctor=[{"territory_id": territory} for territory in range(1, 6)],
        fact_prescriptions=make_sales_rows(125_000, 400_000, 125_000, 0, 900_000),
    )
    metrics = ["ttm_rev_lakh", "performance_quartile", "revenue_percentile"]
    actual = collect_by_key(reps.rep_scorecard(spark, folder), "rep_id", *metrics)
    assert actual == {2: (4.0, 1, 100), 1: (1.3, 2, 33), 3: (1.3, 3, 33), 4: (0, 4, 0)}


def test_rep_coverage_counts_only_own_calls_to_assigned_doctors(spark, extracts):
    visits = [(1, 1, 2), (1, 2, 0), (2, 2, 4), (2, 3, 1), (1, 99, 3)]
    folder = extracts(
        dim_sales_rep=[
            {},
            {"employment_status": None},
            {"employment_status": "Vacant"},
        ],
        dim_territory=[{}, {"rep_id": 2, "region_id": 99}],
        dim_doctor=[{}, {}, {"territory_id": 2}],
        fact_prescriptions=make_sales_rows(10, 20, 70),
        fact_sales_calls=[
            {"rep_id": rep, "doctor_id": doctor, "calls_made": count}
            for rep, doctor, count in visits
        ],
    )
    assert sorted(
        reps.rep_productivity(spark, folder).drop("rep_name", "region_id").collect()
    ) == [
        (1, "Active", 2, 1, 50, "red", 5, 30, 0.4, 2),
        (2, "Active", 1, 1, 100, "green", 5, 70, 0.2, 1),
        (3, "Vacant", 0, 0, None, "red", 0, 0, None, 3),
    ]


def test_coverage_gap_requires_both_low_coverage_and_large_panel(spark, extracts):
    # Of nine territories, 1 and 2 have no calls, so the lower quartile of coverage is 100. The median panel is 500.
    panels = [12_350, 100, 200, 300, 400, 500, 600, 700, 800]
    folder = extracts(
        dim_territory=[{}] * 9,
        dim_doctor=[
            {"territory_id": n, "patient_panel_size": panel}
            for n, panel in enumerate(panels, start=1)
        ],
        fact_sales_calls=[{"doctor_id": doctor} for doctor in range(3, 10)],
    )
    (actual,) = coverage.coverage_gap(spark, folder).collect()
    assert actual == (1, "region_name", "North", "rep_name", "Active", 1, 0, 12.4, 1)


def test_roi_ladder_accumulates_rounded_shares_in_ascending_roi_order(spark, extracts):
    channels = {
        "Print": (1e7, 1000),
        "Radio": (1e7, 1001),
        "Web": (1e7, 6000),
        "Free": (0, 5),
    }
    folder = extracts(
        dim_campaign=[{"channel": channel} for channel in channels],
        fact_marketing_spend=[
            {"campaign_id": n, "spend": spend, "conversions": count}
            for n, (spend, count) in enumerate(channels.values(), 1)
        ],
    )
    assert sorted(marketing.roi_ladder(spark, folder).collect()) == [
        ("Free", 0, None, 0, 99.9),
        ("Print", 1, 0.5, 33.3, 66.6),
        ("Radio", 1, 0.5, 33.3, 66.6),
        ("Web", 1, 3, 33.3, 99.9),
    ]


def test_launch_curve_starts_at_launch_and_counts_distinct_prescribers(spark, extracts):
    rows = [
        (9, 202603, 50),
        (1, 202604, 2),
        (2, 202604, 0),
        (1, 202606, 3),
        (2, 202606, 4),
        (None, 202606, 1),
    ]
    folder = extracts(
        dim_product=[{"launch_date": " 2026-04 "}, {"launch_date": "2026-02-30"}],
        fact_prescriptions=[
            {"doctor_id": d, "month_id": month, "units_prescribed": units}
            for d, month, units in rows
        ],
    )
    curve = sorted(trends.launch_curve(spark, folder).collect())
    assert curve == [
        (1, 202604, 0, 2, 1, 1),
        (1, 202605, 1, 0, 0, 1),
        (1, 202606, 2, 8, 2, 2),
    ]


def test_share_movement_uses_basis_points_and_rolls_up_territories_to_region(
    spark, extracts
):
    folder = extracts(
        dim_territory=[{}, {}],
        dim_doctor=[{}, {"territory_id": 2}],
        fact_prescriptions=[
            {"units_prescribed": 30},
            {"units_prescribed": 10, "month_id": 202506},
        ],
        fact_competitor_rx=[
            {"competitor_units": 10},
            {"competitor_units": 10, "month_id": 202506},
            {"competitor_units": 80, "doctor_id": 2},
        ],
    )
    movement_df = market.share_movement(spark, folder)
    actual = collect_by_key(movement_df, "territory_id", *movement_df.columns[3:])
    assert actual == {
        1: (75, 50, 2500, 0.25),
        2: (0, None, None, 1),
        None: (25, 50, -2500, 0.75),
    }


def test_prescriber_is_new_only_if_first_prescription_is_in_trailing_year(
    spark, extracts
):
    rows = [(1, 202506, 5), (1, 202606, 6), (2, 202506, 0), (2, 202606, 4)]
    folder = extracts(
        dim_product=[{}, {}],
        dim_doctor=[{}, {}],
        fact_prescriptions=[
            {"doctor_id": d, "month_id": month, "units_prescribed": units}
            for d, month, units in rows
        ],
        fact_marketing_spend=[
            {"spend": 500},
            {"spend": 70, "campaign_id": 2, "product_id": 2},
        ],
    )
    assert sorted(marketing.acquisition_cost(spark, folder).collect()) == [
        (1, 1, 500, 10, 2, 1, 50, 250, 500),
        (2, 1, 70, 0, 0, 0, None, None, None),
    ]


def test_slicer_computes_ratios_from_filtered_totals(spark, extracts):
    rows = [
        (1, 1, 202506, 4),
        (1, 1, 202507, 2),
        (1, 2, 202606, 4),
        (1, 3, 202606, 10),
        (2, 1, 202606, 99),
    ]
    folder = extracts(
        dim_region=[{}, {"zone_name": "South"}],
        dim_product=[{}, {}, {}, {"ta_name": "Oncology"}],
        dim_territory=[{}, {"region_id": 2}],
        dim_doctor=[{}, {"territory_id": 2}],
        fact_prescriptions=[
            {
                "doctor_id": doctor,
                "product_id": brand,
                "month_id": month,
                "units_prescribed": n,
                "revenue": 10 * n,
            }
            for doctor, brand, month, n in rows
        ],
        fact_competitor_rx=[
            {"competitor_units": 8},
            {"ta_name": "Oncology", "competitor_units": 500},
        ],
        fact_marketing_spend=[{"spend": 2000, "month_id": 202601}],
    )
    slices = slicer.region_product_slicer(
        spark, folder, first_month=202606, zones=["North"], product_ids=[1, 2]
    )
    metrics = [
        "revenue",
        "margin",
        "ttm_revenue",
        "ttm_prescribers",
        "ttm_roi",
        "ttm_share_pct",
        "ttm_yoy_pct",
    ]
    assert slices.count() == 2 * 3
    assert collect_by_key(
        slices.where("region_id IS NULL"), "product_id", *metrics
    ) == {
        1: (0, 0, 20, 1, 2.5, pytest.approx(100 * 2 / 24), -50),
        2: (40, 24, 40, 1, None, pytest.approx(100 * 4 / 24), None),
        None: (40, 24, 60, 1, 2.5, 25, 50),
    }
