"""Test that healthy data passes every commercial check and that each check can fail independently."""

from __future__ import annotations

import pytest

from rxbeat import Star
from rxbeat.quality import signals
from tests.compare import collect_by_key
from tests.factory import HEALTHY_SETTINGS, make_healthy_rows

EFFORT = signals.effort_signal_checks
PORTFOLIO = signals.portfolio_signal_checks
EROSION = signals.share_erosion_check

# Each case is (report, check expected to fail, table to modify, function returning the overrides for each row).
CHANGES = [
    (
        EFFORT,
        "chases_volume",
        "dim_doctor",
        lambda row: {"patient_panel_size": 9 if row["territory_id"] < 5 else None},
    ),
    (
        EFFORT,
        "diminishing",
        "fact_prescriptions",
        lambda row: {"units_prescribed": row["doctor_id"] ** 2},
    ),
    (
        EFFORT,
        "has_underserved",
        "dim_territory",
        lambda row: {"region_id": 99 if row["region_id"] == 1 else 2},
    ),
    (
        PORTFOLIO,
        "brands_diverge",
        "dim_product",
        lambda _: {"lifecycle_stage": "Mature"},
    ),
    (PORTFOLIO, "spend_skewed", "fact_marketing_spend", lambda _: {"conversions": 400}),
    (EROSION, "passed", "dim_region", lambda _: {"zone_name": "South"}),
]


def get_failed_checks(report, star) -> list[str]:
    return [
        name
        for name, value in report(star.spark, star).first().asDict().items()
        if value is False
    ]


def test_healthy_data_produces_expected_metrics(spark, healthy):
    star = Star.open(spark, healthy, HEALTHY_SETTINGS)
    assert collect_by_key(
        signals.plausibility_checks(spark, star), "check_name", "value", "passed"
    ) == {
        "revenue_reconciliation": (pytest.approx(888 * 18_650 / 1e7), True),
        "marketing_share": (pytest.approx(100 * 3e6 / (2 * 888 * 18_650)), True),
    }
    effort = EFFORT(spark, star).first()
    assert (effort.corr_units, effort.corr_panel, effort.underserved) == pytest.approx(
        (1, -1, 4)
    )
    brand_metrics = (0, 100 * (440 / 592 - 1), 100 * (448 / 296 - 1), True)
    channel_metrics = (0.5, 3, 200 / 3, True)
    assert PORTFOLIO(spark, star).first() == pytest.approx(
        (*brand_metrics, *channel_metrics)
    )
    assert EROSION(spark, star).first() == (50, 25, 50, 50, True)


@pytest.mark.parametrize(
    ("report", "verdict", "table", "change"),
    CHANGES,
    ids=[change[1] for change in CHANGES],
)
def test_each_signal_check_fails_independently(
    spark, extracts, report, verdict, table, change
):
    tables = make_healthy_rows()
    tables[table] = [row | change(row) for row in tables[table]]
    assert get_failed_checks(
        report, Star.open(spark, extracts(**tables), HEALTHY_SETTINGS)
    ) == [verdict]
