"""What acting is worth in money over time: for one vacant territory, and for the whole opportunity register.

In both, a yearly margin is phased in evenly. Hiring is paid up front, in month 0; a rep's cost runs in full from
month 1. Amounts fall due at the end of their month. As for marketing, a return of 1 is break-even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import (
    CRORE,
    crore,
    coalesce_zero,
    ratio,
    sum_or_zero,
    sum_columns,
)
from rxbeat.functions.measures import gross_margin, is_under_competitive_pressure
from rxbeat.operators.combine import (
    explode_records,
    create_literal_df,
    with_group_stats,
    with_scalars,
)
from rxbeat.plans.calls import compute_territory_capacities
from rxbeat.plans.opportunity import compute_lever_values
from rxbeat.plans.segments import load_doctor_values, with_white_space
from rxbeat.settings import Settings
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import COMPETITOR_RX, PRESCRIPTIONS, REP_COST, SCENARIO
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish

# The part of an opportunity that is won once it is phased in, where finance gives no scenarios.
DEFAULT_CAPTURE = {"conservative": 0.25, "base": 0.5, "aggressive": 0.75}
COST_COLUMNS = ("annual_rep_cost", "hiring_cost")


def _load_scenarios(star: Star, inputs: Location | None) -> DataFrame:
    """Finance's scenarios, without those that have a negative rate."""
    defaults = [
        dict(
            zip(
                SCENARIO.columns,
                (number, name, capture, star.settings.annual_discount_rate),
                strict=True,
            )
        )
        for number, (name, capture) in enumerate(DEFAULT_CAPTURE.items(), start=1)
    ]
    ddl = "scenario_id bigint, scenario_name string, capture_rate double, discount_rate double"
    rows = star.planning_input(SCENARIO, inputs) or create_literal_df(
        star.spark, defaults, ddl
    )
    rates = {
        name: F.col(name).cast("double") for name in ("capture_rate", "discount_rate")
    }
    return rows.filter("capture_rate >= 0 AND discount_rate >= 0").withColumns(rates)


def _load_vacancy_costs(star: Star, inputs: Location | None) -> DataFrame:
    """The vacant territories with their two ``COSTS``, null where the budget has none or a negative one."""
    vacant = (
        compute_territory_capacities(star)
        .filter("vacant")
        .select("territory_id", "region_id")
    )
    if not (budget := star.planning_input(REP_COST, inputs)):
        annual = F.lit(float(star.settings.annual_rep_cost))
        return vacant.withColumns(
            {"annual_rep_cost": annual, "hiring_cost": F.lit(0.0)}
        )
    usable = {
        name: F.when(F.col(name) >= 0, F.col(name)).cast("double")
        for name in COST_COLUMNS
    }
    return vacant.join(budget, "territory_id", "left").withColumns(usable)


def _compute_margin_rate(star: Star) -> DataFrame:
    """One row with the gross margin that a rupee of TTM revenue of the known brands carried."""
    brands = (
        star.prescriptions(star.calendar.ttm)
        .groupBy("product_id")
        .agg(*sum_columns("units_prescribed", "revenue"))
    )
    rate = ratio(F.sum(gross_margin("units_prescribed")), F.sum("revenue"))
    return brands.join(star.products, "product_id").agg(rate.alias("margin_rate"))


def cash_flows(cases: DataFrame, settings: Settings) -> DataFrame:
    """Each ``month`` with its ``margin`` and ``cost``, for cases with an ``annual_margin`` and the two ``COSTS``."""
    month = F.col("month")
    margin = (
        F.col("annual_margin")
        / 12
        * F.least(month / max(settings.ramp_up_months, 1), F.lit(1.0))
    )
    cost = F.when(month == 0, F.col("hiring_cost")).otherwise(
        F.col("annual_rep_cost") / 12
    )
    months = cases.withColumn(
        "month", F.explode(F.sequence(F.lit(0), F.lit(settings.appraisal_months)))
    )
    return months.withColumns({"margin": margin, "cost": cost})


def with_investment_metrics(cases: DataFrame, settings: Settings) -> DataFrame:
    """Add the totals of the ``cash_flows``, ``npv`` at the ``discount_rate``, ``roi`` and ``payback_month``.

    The cases must be distinct. What depends on an unknown amount is null, and so is a payback that does
    not come within the appraisal.
    """
    month = F.col("month")
    net = F.col("margin") - F.col("cost")
    costed = F.col("annual_rep_cost").isNotNull() & F.col("hiring_cost").isNotNull()
    flows = cash_flows(cases, settings).withColumn(
        "cost", F.when(costed, F.col("cost"))
    )
    flows = flows.withColumn(
        "balance", F.sum(net).over(Window.partitionBy(*cases.columns).orderBy(month))
    )
    return flows.groupBy(*cases.columns).agg(
        F.sum("margin").alias("total_margin"),
        F.sum("cost").alias("total_cost"),
        F.sum(net / F.pow(1 + F.col("discount_rate"), month / 12)).alias("npv"),
        ratio(F.sum("margin"), F.sum("cost")).alias("roi"),
        F.min(F.when((month > 0) & (F.col("balance") >= 0), month)).alias(
            "payback_month"
        ),
    )


def deployment_business_case(
    spark: SparkSession, source: Source, inputs: Location | None = None
) -> DataFrame:
    """Net present value, return and payback of filling each vacancy, in each of finance's scenarios.

    Every vacant territory with placed doctors is appraised, in rupees. ``plan_scenario`` and ``plan_rep_cost``
    are read from the folder ``inputs``, or else from beside the extracts; without them the settings apply.
    """
    star = open_star(spark, source)
    scenarios = _load_scenarios(star, inputs).agg(
        F.collect_list(F.struct(*SCENARIO.columns)).alias("scenarios")
    )
    vacancies = _load_vacancy_costs(star, inputs).join(star.regions, "region_id")
    star = star.summed_by_year(ttm_only=[PRESCRIPTIONS])
    doctors = with_white_space(load_doctor_values(star, "territory_id"), star.settings)
    prizes = doctors.groupBy("territory_id").agg(
        F.count("*").alias("doctors"), *sum_columns("white_space_value")
    )
    described = [
        "territory_id",
        "region_name",
        "doctors",
        "white_space_value",
        "margin_rate",
        *COST_COLUMNS,
    ]
    cases = with_scalars(
        vacancies.join(prizes, "territory_id"), _compute_margin_rate(star), scenarios
    )
    margin = F.col("capture_rate") * F.col("white_space_value") * F.col("margin_rate")
    return with_investment_metrics(
        cases.select(*described, F.inline("scenarios")).withColumn(
            "annual_margin", margin
        ),
        star.settings,
    )


def _build_margin_bridge(star: Star) -> DataFrame:
    """One row that leads from the three levers to ``margin_pool_cr``.

    Share recapture falls to the doctors by their competitor units in the pressured market. A doctor's part
    and their white space are the same prescriptions, so the smaller of the two is overlap.
    """
    doctors = pin(
        with_white_space(load_doctor_values(star), star.settings).select(
            "doctor_id", "white_space_value"
        )
    )
    levers = compute_lever_values(star, doctors)
    levers = pin(
        levers.select(
            *(F.greatest(name, F.lit(0.0)).alias(name) for name in levers.columns)
        )
    )
    rivals = activity.get_competitor_rows(star, star.calendar.ttm)
    pressured = activity.join_doctor_geography(star, rivals).filter(
        is_under_competitive_pressure(star.settings)
    )
    exposed = pressured.groupBy("doctor_id").agg(*sum_columns("competitor_units"))
    exposed = with_scalars(
        with_group_stats(exposed, [], all_units=F.sum("competitor_units")), levers
    )
    part = (
        coalesce_zero(ratio("competitor_units", "all_units"))
        * F.col("recapture_cr")
        * CRORE
    )
    overlap = crore(sum_or_zero(F.least(part, "white_space_value"))).alias("overlap_cr")
    revenue = F.col("white_space_cr") + F.col("recapture_cr") - F.col("overlap_cr")
    return with_scalars(
        levers,
        exposed.join(doctors, "doctor_id").agg(overlap),
        _compute_margin_rate(star),
    ).select(
        "white_space_cr",
        "recapture_cr",
        "overlap_cr",
        revenue.alias("revenue_pool_cr"),
        "margin_rate",
        "reallocation_cr",
        (revenue * F.col("margin_rate") + F.col("reallocation_cr")).alias(
            "margin_pool_cr"
        ),
    )


def financial_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    inputs: Location | None = None,
    down: float = 0.8,
    up: float = 1.2,
) -> DataFrame:
    """Appraise the whole opportunity register, in crore, per scenario and with capture or costs ``down`` or ``up``.

    The cost is that of filling every vacancy; one that the budget lacks counts 0, and its territory as
    uncosted. ``inputs`` is as for ``deployment_business_case``. Publishes ``financial_scenarios``, their
    monthly ``cash_flows`` and the ``margin_bridge``.
    """
    star = open_star(spark, source)
    uncosted = F.count_if(
        F.col("annual_rep_cost").isNull() | F.col("hiring_cost").isNull()
    )
    costs = _load_vacancy_costs(star, inputs).agg(
        uncosted.alias("uncosted_vacancies"),
        *(crore(sum_or_zero(name)).alias(name) for name in COST_COLUMNS),
    )
    bridge = pin(
        _build_margin_bridge(
            star.summed_by_year(ttm_only=[PRESCRIPTIONS, COMPETITOR_RX])
        )
    )
    factors = {"none": (1, 1), "capture_down": (down, 1), "capture_up": (up, 1)}
    factors |= {"cost_down": (1, down), "cost_up": (1, up)}
    variants = [
        {
            "sensitivity": name,
            "annual_margin": F.col("margin_pool_cr") * F.col("capture_rate") * capture,
        }
        | {column: F.col(column) * cost for column in COST_COLUMNS}
        for name, (capture, cost) in factors.items()
    ]
    case = ["scenario_id", "sensitivity"]
    pools = ["revenue_pool_cr", "margin_pool_cr", "uncosted_vacancies"]
    described = ["scenario_id", "scenario_name", "discount_rate", *pools]
    cases = pin(
        explode_records(
            with_scalars(_load_scenarios(star, inputs), bridge, costs),
            variants,
            described,
        )
    )

    in_crore = {
        name: f"{name}_cr"
        for name in ("margin", "cost", "total_margin", "total_cost", "npv")
    }
    results = ["total_margin", "total_cost", "npv", "roi", "payback_month"]
    tables = {
        "financial_scenarios": with_investment_metrics(cases, star.settings).select(
            "scenario_name", *case, *pools, *results
        ),
        "cash_flows": cash_flows(cases, star.settings).select(
            *case, "month", "margin", "cost"
        ),
        "margin_bridge": bridge,
    }
    release = publish(
        spark,
        target,
        {name: table.withColumnsRenamed(in_crore) for name, table in tables.items()},
    )
    return release.read("financial_scenarios").drop("scenario_name")
