"""Marketing mix model: estimate each channel's return by regressing monthly revenue on monthly spend."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import coalesce_zero, sum_if, sum_or_zero
from rxbeat.operators.combine import create_literal_df, union_by_name
from rxbeat.operators.series import fill_missing_months
from rxbeat.sources.schema import CHANNELS
from rxbeat.sources.star import Source, Star, open_star

_SERIES_KEYS = ["ta_name", "product_id", "region_id"]
_SPEND_COLUMNS = [f"spend_{index}" for index in range(len(CHANNELS))]

# Eigenvalues of the standardised Gram matrix up to this threshold are treated as zero.
COLLINEARITY_TOLERANCE = 1e-11


def solve_min_norm(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations ``gram @ slopes = rhs``."""
    is_active = gram.diagonal() > 0
    # Standardise before determining the rank, so a low-spend channel is not mistaken for an unused one.
    scale = np.where(is_active, np.sqrt(gram.diagonal()), 1)
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigvals > COLLINEARITY_TOLERANCE
    eigvecs = eigvecs / scale[:, None]
    solution = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ rhs / eigvals[is_nonzero]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero])
    return np.where(is_active, solution - null_basis @ (null_basis.T @ solution), 0.0)


def _build_monthly_panel(star: Star) -> DataFrame:
    """Aggregate revenue and per-channel spend for every closed month, for each brand and region with sales."""
    closed_months = star.calendar.closed
    keys = ["product_id", "region_id", "month_id"]
    sales = activity.join_doctor_geography(
        star, star.prescriptions(closed_months)
    ).select(*keys, "revenue")
    spend = star.spend(closed_months).join(
        star.campaigns.select("campaign_id", "channel"), "campaign_id"
    )
    facts = union_by_name([sales, spend.select(*keys, "channel", "spend")]).join(
        star.products, "product_id"
    )
    totals = facts.groupBy(*_SERIES_KEYS, "month_id").agg(
        F.count("revenue").alias("prescriptions"),
        sum_or_zero("revenue").alias("revenue"),
        *(
            coalesce_zero(sum_if(F.col("channel") == channel, "spend")).alias(name)
            for name, channel in zip(_SPEND_COLUMNS, CHANNELS, strict=True)
        ),
    )
    panel = fill_missing_months(
        totals,
        _SERIES_KEYS,
        ["prescriptions", "revenue", *_SPEND_COLUMNS],
        closed_months,
    )
    return panel.withColumn(
        "sold", F.sum("prescriptions").over(Window.partitionBy(*_SERIES_KEYS)) > 0
    ).filter("sold")


def marketing_mix_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate revenue per rupee for each allowed channel and therapeutic area, with brand-region fixed effects.

    Centring each series removes its intercept, and Spark then sums the cross products, so only a
    five-by-five system per area is solved. If channels are collinear, the minimum-norm solution
    is used; an unused channel gets a slope of 0.
    """
    over = f"OVER (PARTITION BY {', '.join(_SERIES_KEYS)})"
    variables = [*_SPEND_COLUMNS, "revenue"]
    # Scale by the number of months so the deviations are exact decimals and constant spend centres to exactly 0.
    deviations = [
        f"double({name} * count(*) {over} - sum({name}) {over}) AS {name}"
        for name in variables
    ]
    centred = _build_monthly_panel(open_star(spark, source)).selectExpr(
        "ta_name", *deviations
    )
    cross_products = ", ".join(
        f"sum({row} * {column})" for row in _SPEND_COLUMNS for column in variables
    )
    # Safe to collect: one row per therapeutic area, and the product catalogue has only a few.
    area_moments = (
        centred.groupBy("ta_name")
        .agg(F.expr(f"array({cross_products})"), F.count("*"))
        .collect()
    )

    records = []
    for area, moments, observations in area_moments:
        system = np.reshape(moments, (len(_SPEND_COLUMNS), len(variables)))
        slopes = solve_min_norm(system[:, :-1], system[:, -1])
        records += [
            {
                "ta_name": area,
                "channel": channel,
                "revenue_per_rupee": slope,
                "observations": observations,
            }
            for channel, slope in zip(CHANNELS, slopes.tolist(), strict=True)
        ]
    return create_literal_df(
        spark,
        records,
        "ta_name string, channel string, revenue_per_rupee double, observations bigint",
    )
