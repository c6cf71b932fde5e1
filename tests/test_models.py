"""Tests for models and sketches, using brute-force NumPy references, holdout accuracy and synthetic data."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxbeat.analytics import sketches
from rxbeat.catalog import CATALOG
from rxbeat.definitions import has_definition
from rxbeat.models.clustering import adjusted_rand_index, segment_validation
from rxbeat.models.forecast import (
    brand_region_forecast,
    forecast_summary,
    revenue_forecast,
)
from rxbeat.models.marketing_mix import marketing_mix_model, solve_min_norm
from rxbeat.models.potential import doctor_potential_model
from rxbeat.models.referrals import network_influence_score, referral_centrality
from rxbeat.models.response import call_response_fit
from rxbeat.models.seasonal_trend import SeasonalTrend
from rxbeat.session import map_concurrently
from rxbeat.sources.schema import CHANNELS
from tests import factory
from tests.compare import collect_by_key, load_pandas_table


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_closed_sales(source_dir) -> pd.DataFrame:
    """Load prescriptions for known products in closed months."""
    months = load_pandas_table(source_dir, "closed_months")[["month_id", "month_no"]]
    products = load_pandas_table(source_dir, "dim_product")[["product_id", "ta_name"]]
    return (
        load_pandas_table(source_dir, "clean_prescriptions")
        .merge(months)
        .merge(products)
    )


def load_sales_with_region(source_dir) -> pd.DataFrame:
    return load_closed_sales(source_dir).merge(
        load_pandas_table(source_dir, "placed_doctors")[
            ["doctor_id", "region_id", "zone_name"]
        ]
    )


def test_jobs_without_reference_query_handle_empty_facts(spark, silent):
    # Skip code_list_checks: it reads no fact tables and only accepts a dump as its source.
    names = [
        name
        for name in CATALOG
        if not has_definition(name) and name != "code_list_checks"
    ]
    for name, rows in zip(
        names,
        map_concurrently(
            spark, lambda name: CATALOG[name](spark, silent).collect(), names
        ),
    ):
        assert all(
            np.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        ), name


def forecast_series(spark, values, horizon) -> list[float]:
    month_ids = tuple(
        month["month_id"] for month in factory.calendar(len(values), forecast=0)
    )
    model = SeasonalTrend(month_ids, horizon)
    history_df = factory.create_df(
        spark,
        {"month_id": "bigint", "units": "double"},
        list(zip(month_ids, values, strict=True)),
    )
    predictions = [
        model.predict(F.col("summary"), F.lit(step + 1)) for step in range(horizon)
    ]
    return list(
        history_df.agg(model.summarise("units").alias("summary"))
        .select(*predictions)
        .first()
    )


def test_forecast_extrapolates_synthetic_trend_and_seasonality(spark):
    time = np.arange(48)
    series = 100 + 0.8 * time + 10 * np.sin(2 * np.pi * time / 12)
    assert forecast_series(spark, series[:36], 12) == pytest.approx(series[36:])


def test_forecast_handles_short_and_declining_series(spark):
    assert forecast_series(spark, [], 2) == [0, 0]
    assert forecast_series(spark, [7], 2) == pytest.approx([7, 7])
    assert forecast_series(spark, [9, 7, 5, 3], 3) == pytest.approx([1, 0, 0])


def test_revenue_forecast_is_close_to_seasonal_naive_with_drift(spark, sample):
    result = revenue_forecast(spark, sample).toPandas().sort_values("horizon")
    revenue = (
        load_pandas_table(sample, "monthly_portfolio")
        .sort_values("month_id")
        .revenue.to_numpy()
        / 1e7
    )
    naive_forecast = revenue[-12:] + (revenue[-12:].sum() - revenue[-24:-12].sum()) / 12
    opportunity_cr = (
        load_pandas_table(sample, "opportunity_bridge")
        .query("step_no in (2, 3)")
        .value_cr.sum()
    )
    assert list(result.baseline_cr) == pytest.approx(naive_forecast, rel=0.15)
    assert result.baseline_cr.sum() == pytest.approx(naive_forecast.sum(), rel=0.06)
    assert list(result.uplift_cr) == pytest.approx(
        opportunity_cr * 0.5 * np.arange(1, 13) / 144
    )
    assert list(result.scenario_cr) == pytest.approx(
        list(result.baseline_cr + result.uplift_cr)
    )
    summary = forecast_summary(spark, sample).first()
    assert summary.scenario_cr == pytest.approx(result.scenario_cr.sum())
    assert summary.exit_run_rate_cr == pytest.approx(12 * result.scenario_cr.iloc[-1])


def test_backtest_outperforms_seasonal_naive_baseline(spark, sample):
    keys = ["product_id", "region_id"]
    units = (
        load_sales_with_region(sample)
        .pivot_table("units_prescribed", keys, "month_no", "sum", fill_value=0)
        .to_numpy()
    )
    result = (
        brand_region_forecast(spark, sample).toPandas().sort_values([*keys, "horizon"])
    )
    backtest = result[result.phase == "backtest"]
    assert len(result) == 18 * len(units)
    assert (result.predicted_units >= 0).all()
    assert result[result.phase == "forecast"].actual_units.isna().all()
    assert list(backtest.actual_units) == list(units[:, -6:].ravel())
    assert (backtest.predicted_units - backtest.actual_units).abs().sum() < abs(
        units[:, -6:] - units[:, -18:-12]
    ).sum()


def test_backtest_excludes_holdout_months_from_training(spark, extracts):
    months = [month["month_id"] for month in factory.calendar(forecast=0)]
    rows = [
        {"month_id": month, "units_prescribed": 500 if month > 202512 else 10}
        for month in months
    ]
    backtest_df = brand_region_forecast(spark, extracts(fact_prescriptions=rows)).where(
        "phase = 'backtest'"
    )
    assert collect_by_key(backtest_df, "horizon", "predicted_units") == pytest.approx(
        dict.fromkeys(range(1, 7), 10)
    )


def test_adjusted_rand_index_matches_pair_counting():
    labels = [("a", 1)] * 4 + [("a", 2)] * 2 + [("b", 2)] * 3 + [("c", 1)]
    same_label = np.array(
        [(p[0] == q[0], p[1] == q[1]) for p, q in combinations(labels, 2)]
    )
    chance_agreement = same_label.sum(axis=0).prod() / len(same_label)
    expected = (same_label.all(axis=1).sum() - chance_agreement) / (
        same_label.sum() / 2 - chance_agreement
    )
    assert adjusted_rand_index(
        {label: labels.count(label) for label in labels}
    ) == pytest.approx(expected)
    assert adjusted_rand_index({("a", 1): 10**11, ("b", 2): 10**11}) == 1


def test_clusters_are_compact_and_metrics_match_reference(spark, folder):
    result = (
        segment_validation(spark, folder)
        .toPandas()
        .merge(load_pandas_table(folder, "doctor_segments"))
    )
    assert len(result) == len(load_pandas_table(folder, "dim_doctor"))
    points = result[["panel", "ttm_revenue"]]
    points = (points - points.mean()) / points.std(ddof=0)
    clusters = result.cluster_id
    segments = result.potential_tier + result.value_tier

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    def compute_squared_distances(other_points):
        return ((points.to_numpy()[:, None] - other_points.to_numpy()) ** 2).sum(axis=2)

    centroids = points.groupby(clusters).mean()
    assert (
        centroids.index[compute_squared_distances(centroids).argmin(axis=1)] == clusters
    ).mean() >= 0.95
    assert compute_inertia(clusters) <= 0.6 * compute_inertia(segments)

    membership = pd.get_dummies(clusters).to_numpy()
    distance_sums = compute_squared_distances(points) @ membership
    sizes = membership.sum(axis=0)
    intra_dist = distance_sums[membership] / np.maximum(membership @ sizes - 1, 1)
    nearest_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    silhouettes = np.where(
        membership @ sizes > 1,
        (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist),
        0,
    )
    assert list(result.silhouette.unique()) == pytest.approx([silhouettes.mean()])
    expected_ari = adjusted_rand_index(
        result.groupby([clusters, segments]).size().to_dict()
    )
    assert list(result.adjusted_rand.unique()) == pytest.approx([expected_ari])


def test_potential_model_explains_out_of_sample_variance(spark, sample):
    result = doctor_potential_model(spark, sample).toPandas()
    assert len(result.merge(load_pandas_table(sample, "doctor_activity"))) == len(
        load_pandas_table(sample, "dim_doctor")
    )
    assert (
        (result.expected_units - result.ttm_units) ** 2
    ).mean() <= 0.92 * result.ttm_units.var(ddof=0)
    assert result.expected_units.min() >= 0
    assert (result.potential_score.min(), result.potential_score.max()) == (0, 100)


def test_own_sales_do_not_leak_into_doctor_potential(spark, awkward, extracts):
    tables = factory.make_edge_case_rows()
    tables["fact_prescriptions"].append(
        {"rx_id": -1, "doctor_id": 5, "units_prescribed": 10**6}
    )
    before, after = (
        collect_by_key(
            doctor_potential_model(spark, source_dir), "doctor_id", "expected_units"
        )
        for source_dir in (awkward, extracts(**tables))
    )
    assert len(before) == len(tables["dim_doctor"])
    assert before != after
    assert before[5] == after[5]


def test_response_curve_fits_as_well_as_grid_search(spark, folder):
    sales = load_sales_with_region(folder)
    sales["y"] = sales.units_prescribed / sales.groupby(
        ["doctor_id", "product_id"]
    ).units_prescribed.transform("mean")
    calls = (
        load_pandas_table(folder, "clean_calls")
        .groupby(["doctor_id", "month_id"], as_index=False)
        .calls_made.sum()
    )
    by_zone = (
        sales.dropna(subset="y")
        .merge(calls, how="left")
        .fillna({"calls_made": 0})
        .groupby("zone_name")
    )
    fits = collect_by_key(
        call_response_fit(spark, folder),
        "zone_name",
        "observations",
        "base",
        "lift",
        "k",
    )
    assert fits.keys() == by_zone.groups.keys()
    for zone, zone_sales in by_zone:
        observations, base, lift, k = fits[zone]
        x, y = zone_sales.calls_made.to_numpy(float), zone_sales.y.to_numpy()
        assert observations == len(zone_sales)
        if x.min() == x.max():
            assert (base, lift, k) == (None, None, None)
            continue
        best_r2 = max(
            np.corrcoef(np.exp(-rate * x), y)[0, 1] ** 2
            for rate in np.linspace(0.05, 3, 600)
        )
        r2 = 1 - np.mean((y - base - lift * (1 - np.exp(-k * x))) ** 2) / y.var()
        assert 0.05 <= k <= 3
        assert r2 >= 0.999 * best_r2


def test_response_curve_is_null_when_calls_are_constant(spark, extracts):
    source_dir = extracts(
        fact_prescriptions=[{"units_prescribed": 3}, {"month_id": 202601}]
    )
    assert call_response_fit(spark, source_dir).collect() == [
        ("North", 2, None, None, None)
    ]


def test_marketing_mix_matches_least_squares_with_series_fixed_effects(spark, folder):
    series_cols = ["product_id", "region_id"]
    months = list(load_pandas_table(folder, "closed_months").month_id)
    spend = load_pandas_table(folder, "clean_spend").merge(
        load_pandas_table(folder, "dim_campaign")[["campaign_id", "channel"]]
    )
    spend = spend.pivot_table("spend", [*series_cols, "month_id"], "channel", "sum")
    result = (
        marketing_mix_model(spark, folder).toPandas().set_index(["ta_name", "channel"])
    )
    by_area = load_sales_with_region(folder).groupby("ta_name")
    assert len(result) == len(by_area) * len(CHANNELS)
    for area, area_sales in by_area:
        series_keys = sorted(area_sales.groupby(series_cols).groups)
        grid = [(*key, month) for key in series_keys for month in months]
        y = (
            area_sales.groupby([*series_cols, "month_id"])
            .revenue.sum()
            .reindex(grid, fill_value=0)
            .to_numpy()
        )
        x = spend.reindex(index=grid, columns=list(CHANNELS)).fillna(0).to_numpy()
        coefficients = np.linalg.lstsq(
            np.hstack([x, np.eye(len(series_keys)).repeat(len(months), axis=0)]), y
        )[0]
        fitted = result.loc[area].loc[list(CHANNELS)]
        assert list(fitted.revenue_per_rupee) == pytest.approx(
            coefficients[: len(CHANNELS)], rel=1e-6, abs=1e-6
        )
        assert set(fitted.observations) == {len(grid)}


def test_min_norm_solution_splits_effect_across_collinear_channels():
    large_spend = np.array([3e9, -1e9, -2e9, 0])
    small_spend = np.array([0.01, 0.01, 0, -0.02])
    spend = np.column_stack([large_spend, 2 * large_spend, small_spend, np.zeros(4)])
    gram = spend.T @ spend
    assert solve_min_norm(gram, gram @ [5, 0, 0, 0])[[0, 1, 3]] == pytest.approx(
        [1, 2, 0]
    )
    assert solve_min_norm(gram, gram @ [0, 0, 7, 0]) == pytest.approx(
        [0, 0, 7, 0], abs=1e-3
    )


def dense_page_rank(
    doctors: pd.DataFrame, hospitals: pd.DataFrame, damping: float
) -> np.ndarray:
    """Compute referral PageRank with a direct solve on the dense doctor-to-doctor transition matrix."""
    hospitals = hospitals[hospitals.hospital_id.isin(doctors.hospital_id)]

    def normalise_rows(weights):
        return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)

    works_at = (
        doctors.hospital_id.to_numpy()[:, None] == hospitals.hospital_id.to_numpy()
    )
    same_territory = (
        doctors.territory_id.to_numpy()[:, None] == hospitals.territory_id.to_numpy()
    )
    to_hospital = normalise_rows(
        works_at
        + normalise_rows(same_territory * np.fmax(hospitals.bed_count.to_numpy(), 1))
    )
    to_doctor = normalise_rows(
        works_at.T * (np.fmax(doctors.years_in_practice.to_numpy(), 0) + 1)
    )
    teleport_weights = np.fmax(doctors.patient_panel_size.to_numpy(), 0) + 1
    scores = np.linalg.solve(
        np.eye(len(doctors)) - damping * (to_hospital @ to_doctor).T, teleport_weights
    )
    return scores / scores.mean()


def test_centrality_matches_dense_page_rank(spark, folder):
    doctors = load_pandas_table(folder, "dim_doctor")
    result = doctors[["doctor_id"]].merge(referral_centrality(spark, folder).toPandas())
    expected = dense_page_rank(doctors, load_pandas_table(folder, "dim_hospital"), 0.5)
    assert list(result.centrality) == pytest.approx(expected, rel=1e-3)
    assert sorted(result.centrality_rank) == list(range(1, len(doctors) + 1))
    assert result.sort_values("centrality_rank").centrality.is_monotonic_decreasing


def test_centrality_contributes_up_to_25_percent_of_influence_score(spark, extracts):
    source_dir = extracts(dim_doctor=[{"kol_flag": "yes"}, {"hospital_id": None}])
    scores = collect_by_key(
        network_influence_score(spark, source_dir), "doctor_id", "influence_score"
    )
    assert scores == pytest.approx({1: 0.75 * 80 + 25, 2: 0.75 * 20})


def test_approx_reach_is_close_to_exact_distinct_count(spark, folder):
    sales = load_closed_sales(folder).query("units_prescribed > 0")
    result = (
        sketches.approx_prescriber_reach(spark, folder)
        .toPandas()
        .fillna({"product_id": -1})
    )
    exact_counts = {}
    for month in load_pandas_table(folder, "closed_months").itertuples():
        window = sales[sales.month_no.between(month.month_no - 11, month.month_no)]
        reach = window.groupby("product_id").doctor_id.nunique().to_dict() | {
            -1: window.doctor_id.nunique()
        }
        exact_counts |= {
            (product, month.month_id): doctor_count
            for product, doctor_count in reach.items()
        }
    expected = np.array(
        [exact_counts.get(key, 0) for key in zip(result.product_id, result.month_id)]
    )
    error = abs(result.prescribers_estimate.to_numpy() - expected)
    assert len(result) == (len(load_pandas_table(folder, "dim_product")) + 1) * len(
        load_pandas_table(folder, "closed_months")
    )
    assert (error <= np.maximum(0.05 * expected, 1)).all()
    assert (error[expected == 0] == 0).all()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    prescriptions = load_pandas_table(folder, "clean_prescriptions").merge(
        load_pandas_table(folder, "dim_product")
    )
    sorted_revenues = {
        product: np.sort(revenue)
        for product, revenue in prescriptions.groupby("product_id").revenue
    }
    result = sketches.approx_rx_quantiles(spark, folder).collect()
    assert len(result) == 4 * len(sorted_revenues)
    for product, pct, count, estimate in result:
        ranks = np.flatnonzero(sorted_revenues[product] == float(estimate)) + 1
        assert count == len(sorted_revenues[product])
        assert abs(ranks - pct / 100 * count).min() <= 0.001 * count + 1


def test_approx_deciles_preserve_ties_and_ordering(spark, folder):
    result = (
        sketches.approx_value_deciles(spark, folder)
        .toPandas()
        .astype({"ttm_revenue": float})
    )
    assert len(result.merge(load_pandas_table(folder, "doctor_activity"))) == len(
        load_pandas_table(folder, "dim_doctor")
    )
    ranks = result.ttm_revenue.rank(method="min", ascending=False) - 1
    tolerance = 0.002 * len(result) + 1
    assert result.decile.between(
        *(
            10 * (ranks + offset) // len(result) + 1
            for offset in (-tolerance, tolerance)
        )
    ).all()
    assert (result.groupby("ttm_revenue").decile.nunique() == 1).all()
    assert result.sort_values("ttm_revenue").decile.is_monotonic_decreasing
