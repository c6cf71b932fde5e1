"""Registry of reports and jobs by name. Each entry takes a SparkSession and a source and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rxbeat.analytics import (
    brands,
    coverage,
    cubes,
    effort,
    geography,
    kpi,
    market,
    marketing,
    reps,
    sketches,
    slicer,
    targeting,
    trends,
)
from rxbeat.jobs import (
    calendar,
    dashboard,
    extracts,
    incentives,
    incremental,
    planning,
    processing,
    rebuild,
    refresh,
    restatements,
    reviews,
    warehouse,
)
from rxbeat.models import (
    clustering,
    forecast,
    marketing_mix,
    potential,
    referrals,
    response,
)
from rxbeat.plans import (
    allocation,
    balancing,
    calls,
    finance,
    opportunity,
    recommendations,
    scoring,
    segments,
)
from rxbeat.quality import (
    code_lists,
    constraints,
    links,
    master_data,
    signals,
    structure,
    suite,
)
from rxbeat.streaming import live_kpis, monitor

CatalogEntry = Callable[..., DataFrame]

SECTIONS: dict[str, tuple[CatalogEntry, ...]] = {
    "Loading": (
        extracts.raw_csv_ingest,
        processing.clean_prescriptions,
        processing.clean_all_tables,
        processing.data_quality_report,
        warehouse.warehouse_load,
        rebuild.daily_rebuild,
        incremental.incremental_fact_load,
        restatements.restatement_upsert,
        calendar.build_calendar,
    ),
    "Data quality": (
        extracts.column_profile,
        master_data.coerce_master_types,
        constraints.constraint_violations,
        links.orphan_keys,
        code_lists.code_list_checks,
        structure.structural_checks,
        signals.plausibility_checks,
        signals.effort_signal_checks,
        signals.portfolio_signal_checks,
        signals.share_erosion_check,
        suite.quality_checks,
    ),
    "KPI views": (
        kpi.period_flags,
        kpi.rx_enriched,
        kpi.doctor_kpi,
        kpi.doctor_summary,
        kpi.territory_kpi,
        kpi.product_performance,
        kpi.region_market_share,
        kpi.marketing_roi,
        kpi.monthly_portfolio,
        kpi.data_summary,
    ),
    "Targeting": (
        targeting.top_doctors,
        targeting.top_prescribers,
        targeting.region_leader,
        targeting.decile_migration,
        targeting.doctor_decile_moves,
        targeting.decile_by_group,
        targeting.revenue_concentration,
        targeting.top_hospitals,
        targeting.top_hospitals_ranked,
    ),
    "Regions and market share": (
        geography.regional_scorecard,
        geography.zone_rollup,
        geography.geography_drilldown,
        geography.commercial_scorecard,
        market.market_by_area,
        market.weakest_share,
        market.share_trend,
        market.share_trend_summary,
        market.share_movement,
        market.doctor_market_share,
    ),
    "Brands and trends": (
        brands.product_rank_in_area,
        brands.brand_growth,
        brands.mix_shift,
        brands.product_matrix,
        brands.rx_growth,
        brands.growth_drivers,
        trends.revenue_trend,
        trends.portfolio_momentum,
        trends.lifecycle_revenue_matrix,
        trends.rolling_revenue,
        trends.launch_curve,
        trends.dense_prescription_grid,
    ),
    "Marketing": (
        marketing.channel_roi,
        marketing.roi_ladder,
        marketing.channel_reallocation,
        marketing.voice_vs_market_share,
        marketing.regional_voice_gap,
        marketing.campaign_funnel,
        marketing.acquisition_cost,
    ),
    "Field force": (
        effort.effort_gap,
        effort.call_decile_returns,
        effort.diminishing_returns,
        effort.effort_correlation,
        coverage.territory_coverage,
        coverage.underserved_territories,
        coverage.coverage_gap,
        reps.rep_scorecard,
        reps.rep_effectiveness,
        reps.rep_productivity,
        reps.rep_monthly_activity,
        reps.call_to_rx_conversion,
        incentives.rep_incentives,
    ),
    "Dashboards and reviews": (
        cubes.slicer_cube,
        cubes.product_calendar_drilldown,
        dashboard.dashboard_extracts,
        refresh.dashboard_refresh,
        dashboard.doctor_drillthrough,
        slicer.region_product_slicer,
        reviews.diagnostic_report,
        reviews.opportunity_register,
    ),
    "Segments and scores": (
        segments.doctor_segments,
        segments.segment_summary,
        segments.white_space_by_action,
        segments.hospital_segments,
        segments.hospital_tier_summary,
        segments.hospital_opportunity,
        scoring.opportunity_score,
        scoring.influence_score,
        scoring.doctor_feature_scaling,
    ),
    "Plans": (
        calls.priority_tier_summary,
        calls.top_priority_doctors,
        calls.territory_opportunity,
        calls.act_now_list,
        calls.call_plan,
        calls.territory_plan,
        calls.field_plan_summary,
        planning.field_planning,
        balancing.territory_balancing,
        allocation.call_capacity_allocation,
        allocation.budget_split,
        allocation.calibrate_to_target,
        opportunity.share_recapture,
        opportunity.opportunity_bridge,
        opportunity.region_quadrant,
        opportunity.region_opportunity_top,
        finance.deployment_business_case,
        finance.financial_model,
        recommendations.field_recommendations,
    ),
    "Models": (
        forecast.revenue_forecast,
        forecast.forecast_summary,
        forecast.brand_region_forecast,
        clustering.segment_validation,
        potential.doctor_potential_model,
        response.call_response_fit,
        marketing_mix.marketing_mix_model,
        referrals.referral_centrality,
        referrals.network_influence_score,
    ),
    "Sketches": (
        sketches.approx_prescriber_reach,
        sketches.approx_rx_quantiles,
        sketches.approx_value_deciles,
    ),
    "Streams": (
        live_kpis.stream_monthly_portfolio,
        live_kpis.stream_market_share,
        live_kpis.stream_call_coverage,
        monitor.stream_feed_monitor,
    ),
}

CATALOG: dict[str, CatalogEntry] = {
    entry.__name__: entry for entries in SECTIONS.values() for entry in entries
}
