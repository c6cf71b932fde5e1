"""Test territory balancing invariants, recommendation totals and hand-calculated investment metrics."""

from __future__ import annotations

import random
from unittest.mock import ANY

import pandas as pd
import pytest

from rxbeat import Release, Settings, Star
from rxbeat.plans.balancing import balance_territories, territory_balancing
from rxbeat.plans.finance import (
    with_investment_metrics,
    deployment_business_case,
    financial_model,
)
from rxbeat.plans.recommendations import field_recommendations
from tests.compare import collect_by_key, load_pandas_table
from tests.factory import create_df

DOCTOR_COLUMNS = dict.fromkeys(
    ["doctor_id", "territory_id", "ideal_calls", "score_position"], "int"
)
TERRITORY_COLUMNS = dict.fromkeys(["territory_id", "region_id", "capacity"], "int")


def assert_balanced(plan: pd.DataFrame, territories: pd.DataFrame) -> None:
    """Assert that the plan satisfies the balancing invariants.

    Doctors are reassigned only from overloaded territories and within their region. No reassignment is unnecessary
    or overloads its destination, and no doctor left in an overloaded territory fits elsewhere in the region.
    """
    territories = territories.set_index("territory_id")
    region = territories.region_id

    def compute_spare_capacity(column):
        return territories.capacity.sub(
            plan.groupby(column).ideal_calls.sum(), fill_value=0
        )

    spare_before = compute_spare_capacity("territory_id")
    spare_after = compute_spare_capacity("new_territory_id")
    max_spare_by_region = spare_after.groupby(region).max()
    for doctor in plan.itertuples():
        old_territory = doctor.territory_id
        new_territory = doctor.new_territory_id
        if old_territory != new_territory:
            assert region[old_territory] == region[new_territory]
            assert spare_before[old_territory] < 0
            assert spare_after[new_territory] >= 0
            assert spare_after[old_territory] < doctor.ideal_calls
        elif spare_after[old_territory] < 0:
            assert max_spare_by_region[region[old_territory]] < doctor.ideal_calls


def test_balancing_invariants_hold_for_random_regions(at_scale):
    rng = random.Random(11)

    def sample_skewed_id(count):
        return rng.choice([0, rng.randrange(count), rng.randrange(count)])

    territories = [
        (n, sample_skewed_id(300), 12 * rng.randrange(7)) for n in range(1500)
    ]
    doctors = [
        (n, sample_skewed_id(1500), rng.choice([3, 9, 18]), n) for n in range(7000)
    ]
    plan = balance_territories(
        create_df(at_scale, DOCTOR_COLUMNS, doctors),
        create_df(at_scale, TERRITORY_COLUMNS, territories),
        [3, 9, 18],
    ).toPandas()
    assert sorted(plan.doctor_id) == list(range(7000))
    assert_balanced(plan, pd.DataFrame(territories, columns=list(TERRITORY_COLUMNS)))


def test_balancing_reuses_capacity_freed_by_larger_reassignment(spark):
    territories = create_df(
        spark, TERRITORY_COLUMNS, [(1, 1, 24), (2, 1, 18), (3, 1, 0), (4, 2, 120)]
    )
    doctors = create_df(
        spark,
        DOCTOR_COLUMNS,
        [(1, 1, 18, 2), (2, 1, 18, 1), (3, 3, 3, 4), (4, 3, 9, 3)],
    )
    plan = balance_territories(doctors, territories, [3, 9, 18])
    assert collect_by_key(plan, "doctor_id", "new_territory_id") == {
        1: 1,
        2: 2,
        3: 1,
        4: 3,
    }


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_balancing_invariants_hold_for_call_plan(spark, request, data):
    folder = request.getfixturevalue(data)
    reps = load_pandas_table(folder, "dim_sales_rep").query(
        "employment_status != 'Vacant' and monthly_call_target > 0"
    )
    territories = load_pandas_table(folder, "dim_territory").merge(
        reps[["rep_id", "monthly_call_target"]], how="left"
    )
    plan = territory_balancing(spark, folder).toPandas()
    assert (
        len(plan)
        == len(plan.merge(load_pandas_table(folder, "call_plan")))
        == len(load_pandas_table(folder, "call_plan"))
    )
    assert (plan.territory_id != plan.new_territory_id).any()
    assert_balanced(
        plan,
        territories.assign(capacity=12 * territories.monthly_call_target.fillna(0)),
    )


def test_recommendations_are_complete_unique_and_reconcile_with_lever_totals(
    spark, sample
):
    actual = field_recommendations(spark, sample).toPandas().sort_values("priority")
    plans = load_pandas_table(sample, "territory_plan")
    num_channels = load_pandas_table(sample, "channel_reallocation").channel.nunique()
    assert list(actual.priority) == list(range(1, len(actual) + 1))
    assert actual.value_cr.is_monotonic_decreasing
    assert actual[["action", "value_cr", "evidence"]].notna().all(axis=None)
    assert not actual.duplicated(["scope", "subject_id"]).any()
    counts = {
        "territory": len(plans),
        "brand": len(load_pandas_table(sample, "dim_product")),
        "channel": num_channels,
    }
    assert actual.scope.value_counts().to_dict() == counts
    assert (actual.action == "fill the vacancy").sum() == plans.vacant.sum()

    lever_totals = actual.groupby("lever").value_cr.sum()
    register = load_pandas_table(sample, "opportunity_register").set_index("lever")
    assert lever_totals.white_space == pytest.approx(plans.white_space_cr.sum())
    for lever in ("share_recapture", "marketing_reallocation"):
        assert lever_totals[lever] == pytest.approx(register.value_cr[lever], abs=0.05)


def test_payback_occurs_when_cumulative_ramped_margin_covers_cost(spark):
    # The rep costs 100 a month at a 100% monthly discount rate. A margin of 120 gives cash flows of -40, 20, 20, 20.
    columns = dict.fromkeys(
        ["annual_margin", "annual_rep_cost", "hiring_cost", "discount_rate"], "double"
    )
    rows = [
        (1440, 1200, 0, 2**12 - 1),
        (0, 1200, 0, 2**12 - 1),
        (2400, 1200, 150, 0),
        (1, 1200, None, 0),
    ]
    cases = with_investment_metrics(
        create_df(spark, columns, rows), Settings(ramp_up_months=2, appraisal_months=4)
    )
    actual = collect_by_key(cases, "annual_margin", "npv", "roi", "payback_month")
    assert actual[1440] == pytest.approx((-40 / 2 + 20 / 4 + 20 / 8 + 20 / 16, 1.05, 3))
    assert actual[0] == (pytest.approx(-93.75), 0, None)
    assert actual[2400] == pytest.approx((150, 700 / 550, 3))
    assert actual[1] == (None, None, None)


def make_overlapping_pool_rows() -> dict[str, list[dict]]:
    """Build rows in which the white space and share recapture opportunities overlap.

    Doctor 1 has 2 crore of white space and all 3 crore of the recapture; doctor 4 has 4 crore of white space.
    The North's share is 20% of 2,000 units versus 50% elsewhere, so 300 units at 1 lakh each can be recaptured.
    """
    units = {1: 400, 2: 800, 3: 800}
    return {
        "dim_region": [{"zone_name": "North"}, {"zone_name": "South"}],
        "dim_product": [{"unit_price": 100_000, "cost_per_unit": 40_000}],
        "dim_territory": [{"rep_id": None}, {"region_id": 2}, {"rep_id": 99}],
        "dim_doctor": [{"territory_id": territory} for territory in (1, 2, 2, 2)],
        "fact_prescriptions": [
            {"doctor_id": n, "units_prescribed": units[n], "revenue": units[n] * 1e5}
            for n in units
        ],
        "fact_competitor_rx": [
            {"doctor_id": doctor, "competitor_units": 1600} for doctor in (1, 2)
        ],
        "plan_scenario": [
            {"scenario_name": "base", "capture_rate": 0.5, "discount_rate": 0},
            {"capture_rate": -1},
        ],
        "plan_rep_cost": [
            {"annual_rep_cost": 6e6, "hiring_cost": 2e6},
            {"annual_rep_cost": 1e9},
        ],
    }


def test_financial_model_does_not_double_count_overlapping_pools(
    spark, extracts, tmp_path
):
    model = financial_model(spark, extracts(**make_overlapping_pool_rows()), tmp_path)
    actual = collect_by_key(model, "sensitivity", *model.columns[2:])
    # 7 crore at a 60% margin and a 50% capture rate, for (1 + 2 + ... + 12) / 144 + 2 years.
    margin = 7 * 0.6 * 0.5 * (78 / 144 + 2)
    assert actual["none"] == pytest.approx(
        (7, 4.2, 1, margin, 2, margin - 2, margin / 2, 9)
    )
    assert actual["capture_down"][3:5] == pytest.approx((0.8 * margin, 2))
    assert actual["cost_up"][3:5] == pytest.approx((margin, 2.4))
    release = Release(spark, tmp_path)
    assert release.read("margin_bridge").first() == pytest.approx(
        (6, 3, 2, 7, 0.6, 0, 4.2)
    )
    assert release.read("cash_flows").count() == 5 * 37
    assert release.read("financial_scenarios").first().scenario_name == "base"


def test_missing_planning_inputs_fall_back_to_settings(spark, extracts):
    folder = extracts(**make_overlapping_pool_rows())
    star = Star(
        spark, Star.open(spark, folder).raw, settings=Settings(annual_rep_cost=5e6)
    )
    defaults = collect_by_key(
        deployment_business_case(spark, star),
        "scenario_name",
        "annual_margin",
        "total_cost",
    )
    assert defaults == {
        "conservative": (3e6, pytest.approx(15e6)),
        "base": (6e6, ANY),
        "aggressive": (9e6, ANY),
    }
    assert collect_by_key(
        deployment_business_case(spark, star, folder), "scenario_name", "total_cost"
    ) == {"base": 2e7}
