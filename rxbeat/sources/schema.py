"""Star schema definition: eight dimensions, four monthly fact tables and their foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """The schema of a source table as delivered.

    ``columns`` maps names to Spark types, with the key first. Fact tables have a ``grain`` and ``measures``.
    ``flags`` and ``dates`` arrive as strings and are parsed during cleaning. Only ``optional`` columns are
    nullable in the warehouse; nulls in a column with a default are replaced by that default.
    """

    name: str
    columns: Mapping[str, str]
    grain: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, bool | int | str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key of a dimension, or the surrogate key assigned to a fact row at ingestion."""
        return next(iter(self.columns))

    @property
    def is_fact(self) -> bool:
        return bool(self.grain)

    @property
    def owner(self) -> str:
        """A fact table's foreign key to its largest dimension, the usual grouping and join key in reports."""
        return "doctor_id" if "doctor_id" in self.grain else self.grain[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


MONTH = Table(
    "dim_month",
    {
        "month_id": "bigint",
        "month_date": "date",
        "cal_year": "smallint",
        "cal_quarter": "smallint",
        "month_num": "smallint",
        "month_name": "string",
        "fiscal_year": "string",
        "is_forecast": "boolean",
    },
    defaults={"is_forecast": False},
)
REGION = Table(
    "dim_region",
    {
        "region_id": "bigint",
        "zone_name": "string",
        "region_name": "string",
        "state_name": "string",
        "rm_id": "bigint",
        "rm_name": "string",
    },
    optional=("rm_id", "rm_name"),
)
PRODUCT = Table(
    "dim_product",
    {
        "product_id": "bigint",
        "ta_name": "string",
        "brand_name": "string",
        "molecule": "string",
        "dosage_form": "string",
        "unit_price": "decimal(10,2)",
        "cost_per_unit": "decimal(10,2)",
        "launch_date": "string",
        "lifecycle_stage": "string",
    },
    dates=("launch_date",),
)
TERRITORY = Table(
    "dim_territory",
    {
        "territory_id": "bigint",
        "region_id": "bigint",
        "rep_id": "bigint",
        "territory_name": "string",
        "city": "string",
        "urbanicity_tier": "string",
    },
    optional=("rep_id",),
)
REP = Table(
    "dim_sales_rep",
    {
        "rep_id": "bigint",
        "region_id": "bigint",
        "rm_id": "bigint",
        "territory_id": "bigint",
        "rep_name": "string",
        "experience_years": "smallint",
        "joining_date": "string",
        "monthly_call_target": "smallint",
        "employment_status": "string",
    },
    dates=("joining_date",),
    defaults={"employment_status": "Active"},
)
HOSPITAL = Table(
    "dim_hospital",
    {
        "hospital_id": "bigint",
        "territory_id": "bigint",
        "hospital_name": "string",
        "hospital_type": "string",
        "bed_count": "int",
        "annual_patient_volume": "int",
        "established_year": "smallint",
    },
)
DOCTOR = Table(
    "dim_doctor",
    {
        "doctor_id": "bigint",
        "hospital_id": "bigint",
        "territory_id": "bigint",
        "doctor_name": "string",
        "specialty": "string",
        "years_in_practice": "smallint",
        "patient_panel_size": "int",
        "kol_flag": "string",
    },
    flags=("kol_flag",),
    optional=("hospital_id",),
    defaults={"kol_flag": False},
)
CAMPAIGN = Table(
    "dim_campaign",
    {
        "campaign_id": "bigint",
        "product_id": "bigint",
        "campaign_name": "string",
        "channel": "string",
        "objective": "string",
        "start_month_id": "bigint",
        "end_month_id": "bigint",
    },
)
PRESCRIPTIONS = Table(
    "fact_prescriptions",
    {
        "rx_id": "bigint",
        "doctor_id": "bigint",
        "product_id": "bigint",
        "month_id": "bigint",
        "units_prescribed": "int",
        "revenue": "decimal(14,2)",
        "new_patient_count": "int",
        "received_at": "timestamp",
    },
    grain=("doctor_id", "product_id", "month_id"),
    measures=("units_prescribed", "revenue", "new_patient_count"),
    defaults={"new_patient_count": 0},
)
COMPETITOR_RX = Table(
    "fact_competitor_rx",
    {
        "comp_rx_id": "bigint",
        "doctor_id": "bigint",
        "ta_name": "string",
        "month_id": "bigint",
        "competitor_units": "int",
        "received_at": "timestamp",
    },
    grain=("doctor_id", "ta_name", "month_id"),
    measures=("competitor_units",),
)
CALLS = Table(
    "fact_sales_calls",
    {
        "call_id": "bigint",
        "rep_id": "bigint",
        "doctor_id": "bigint",
        "month_id": "bigint",
        "calls_planned": "smallint",
        "calls_made": "smallint",
        "samples_dropped": "smallint",
        "received_at": "timestamp",
    },
    grain=("rep_id", "doctor_id", "month_id"),
    measures=("calls_planned", "calls_made", "samples_dropped"),
    defaults={"samples_dropped": 0},
)
SPEND = Table(
    "fact_marketing_spend",
    {
        "spend_id": "bigint",
        "campaign_id": "bigint",
        "product_id": "bigint",
        "region_id": "bigint",
        "month_id": "bigint",
        "spend": "decimal(14,2)",
        "leads": "int",
        "conversions": "int",
        "received_at": "timestamp",
    },
    grain=("campaign_id", "region_id", "month_id"),
    measures=("spend", "leads", "conversions"),
    defaults={"leads": 0, "conversions": 0},
)

DIMENSIONS = (MONTH, REGION, PRODUCT, TERRITORY, REP, HOSPITAL, DOCTOR, CAMPAIGN)
FACTS = (PRESCRIPTIONS, COMPETITOR_RX, CALLS, SPEND)
TABLES = DIMENSIONS + FACTS

# Additional code lists in a normalised dump. The name columns of the first three are denormalised into the star schema.
ZONE = Table("dim_zone", {"zone_id": "bigint", "zone_name": "string"})
MANAGER = Table(
    "dim_regional_manager",
    {
        "rm_id": "bigint",
        "region_id": "bigint",
        "rm_name": "string",
        "experience_years": "smallint",
    },
)
AREA = Table(
    "dim_therapeutic_area",
    {"ta_id": "bigint", "ta_name": "string", "seasonality_profile": "string"},
)
COMPETITOR_PRODUCT = Table(
    "dim_competitor_product",
    {
        "competitor_product_id": "bigint",
        "ta_id": "bigint",
        "competitor_brand": "string",
        "company": "string",
        "unit_price": "decimal(10,2)",
    },
)
CODE_LISTS = (ZONE, MANAGER, AREA, COMPETITOR_PRODUCT)

# Planning inputs from finance, optionally stored alongside the extracts.
SCENARIO = Table(
    "plan_scenario",
    {
        "scenario_id": "bigint",
        "scenario_name": "string",
        "capture_rate": "decimal(4,2)",
        "discount_rate": "decimal(4,2)",
    },
)
REP_COST = Table(
    "plan_rep_cost",
    {
        "territory_id": "bigint",
        "annual_rep_cost": "decimal(12,2)",
        "hiring_cost": "decimal(12,2)",
    },
)

# Allowed values for the warehouse's categorical columns.
URBANICITY_TIERS = ("Metro", "Tier-1", "Tier-2", "Tier-3")
EMPLOYMENT_STATUSES = ("Active", "On-Leave", "Vacant")
HOSPITAL_TYPES = ("Corporate", "Private", "Government", "Nursing Home", "Clinic")
LIFECYCLE_STAGES = ("Launch", "Growth", "Mature", "Decline")
CHANNELS = (
    "Digital & CME",
    "Print & Conferences",
    "Field Samples",
    "Patient Programs",
    "KOL Engagement",
)


@dataclass(frozen=True)
class Link:
    """A foreign key: ``column`` references ``parent_column`` in the ``parent`` table."""

    column: str
    parent: Table
    parent_column: str


_DIMENSION_BY_KEY = {dimension.key: dimension for dimension in DIMENSIONS}
_EXTRA_FOREIGN_KEYS = {
    REP: (Link("rm_id", REGION, "rm_id"),),
    CAMPAIGN: (
        Link("start_month_id", MONTH, "month_id"),
        Link("end_month_id", MONTH, "month_id"),
    ),
    COMPETITOR_RX: (Link("ta_name", PRODUCT, "ta_name"),),
}
# Foreign keys that exist only in a normalised dump, before its code lists are denormalised.
CODE_LIST_FOREIGN_KEYS = {
    REGION: (Link("zone_id", ZONE, "zone_id"), Link("rm_id", MANAGER, "rm_id")),
    MANAGER: (Link("region_id", REGION, "region_id"),),
    REP: (Link("rm_id", MANAGER, "rm_id"),),
    PRODUCT: (Link("ta_id", AREA, "ta_id"),),
    COMPETITOR_PRODUCT: (Link("ta_id", AREA, "ta_id"),),
}


def get_foreign_keys(table: Table) -> tuple[Link, ...]:
    """Return a table's foreign keys: columns named after a dimension's key, plus any declared explicitly."""
    inferred_keys = tuple(
        Link(column, _DIMENSION_BY_KEY[column], column)
        for column in table.columns
        if column != table.key and column in _DIMENSION_BY_KEY
    )
    return inferred_keys + _EXTRA_FOREIGN_KEYS.get(table, ())
