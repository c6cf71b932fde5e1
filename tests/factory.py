"""Build raw test extracts from a few rows. All names, numbers and malformed strings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxbeat import Settings
from rxbeat.sources import schema
from rxbeat.sources.schema import Table

ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Defaults for columns a test omits. Other numeric columns default to 1 and string columns to the column name.
DEFAULT_VALUES = {
    "month_id": 202606,
    "start_month_id": 202601,
    "end_month_id": 202606,
    "zone_name": "North",
    "ta_name": "Cardiology",
    "unit_price": 10,
    "cost_per_unit": 4,
    "launch_date": "2020-01-01",
    "joining_date": "2020-01-01",
    "lifecycle_stage": "Mature",
    "urbanicity_tier": "Metro",
    "employment_status": "Active",
    "hospital_type": "Private",
    "kol_flag": "false",
    "channel": "Digital & CME",
    "received_at": datetime(2026, 7, 3, tzinfo=UTC),
}


def calendar(closed: int = 36, forecast: int = 2) -> list[dict]:
    """Build month dimension rows with June 2026 as the last closed month."""
    rows = []
    for index in range(2026 * 12 + 6 - closed, 2026 * 12 + 6 + forecast):
        month_start = date(index // 12, index % 12 + 1, 1)
        fiscal_year = month_start.year - (month_start.month < 4)
        rows.append(
            {
                "month_id": month_start.year * 100 + month_start.month,
                "month_date": month_start,
                "cal_year": month_start.year,
                "cal_quarter": (month_start.month + 2) // 3,
                "month_num": month_start.month,
                "month_name": month_start.strftime("%B"),
                "fiscal_year": f"FY{fiscal_year}-{(fiscal_year + 1) % 100:02d}",
                "is_forecast": month_start > date(2026, 6, 1),
            }
        )
    return rows


def _create_arrow_table(
    columns: Mapping[str, str], rows: Sequence[Sequence]
) -> pa.Table:
    arrays = {}
    for index, (name, dtype) in enumerate(columns.items()):
        values = [row[index] for row in rows]
        if dtype.startswith("decimal"):
            values = [
                value if value is None else Decimal(str(value)) for value in values
            ]
        arrays[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(arrays)


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given column types and rows."""
    return spark.createDataFrame(_create_arrow_table(columns, rows))


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write one Parquet file. Missing keys default to the 1-based row number; other missing columns use defaults."""
    base = {
        name: DEFAULT_VALUES.get(name, name if dtype == "string" else 1)
        for name, dtype in table.columns.items()
    }
    full_rows = [
        list((base | {table.key: row_id} | row).values())
        for row_id, row in enumerate(rows, start=1)
    ]
    assert all(
        len(row) == len(base) for row in full_rows
    ), f"a row names a column that {table.name} lacks"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(table.columns, full_rows), path)


def append_fact_file(folder: Path, table: Table, rows: list[dict]) -> None:
    """Append a Parquet part file to a fact table's directory."""
    table_dir = folder / f"{table.name}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*.parquet'))):03d}.parquet",
        table,
        rows,
    )


def write_star(folder: Path, **tables: list[dict]) -> Path:
    """Write the star schema. Defaults to a three-year calendar, empty fact tables and one row in other tables."""
    tables.setdefault(schema.MONTH.name, calendar())
    for table in (*schema.DIMENSIONS, schema.SCENARIO, schema.REP_COST):
        write_rows(
            folder / f"{table.name}.parquet", table, tables.get(table.name, [{}])
        )
    for table in schema.FACTS:
        append_fact_file(folder, table, tables.get(table.name, []))
    return folder


def make_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality rows so that ties, exact halves and duplicate grain keys are common.

    The data is skewed: a third of the doctors share a territory, and a third of each fact table duplicates one row.
    Ids are unrelated to arrival order, and the prior year is incomplete.
    """
    rng = random.Random(seed)

    def sample_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def make_fact_rows(table: Table, count: int, **choices: list) -> list[dict]:
        rows = sample_rows(
            count, month_id=month_ids, received_at=arrival_times, **choices
        )
        rows = [row | {table.key: row_id} for row_id, row in enumerate(rows)]
        hot_key_row = {table.key: count, **dict.fromkeys(table.measures, 2)}
        rows += rng.sample(rows, count // 20) + [hot_key_row] * (count // 2)
        return rng.sample(rows, len(rows))

    def make_ids(count: int, *extra_ids: int | None) -> list:
        return [*range(1, count + 1), *extra_ids]

    months = calendar(closed=20)
    month_ids = [
        month["month_id"] for month in months if month["month_id"] != 202510
    ] + [202413, -5, None]
    arrival_times = [
        datetime(2025, month, 1, tzinfo=UTC) + timedelta(microseconds=offset)
        for month in (5, 7, 9)
        for offset in (-1, 0)
    ]
    names = [
        "Ann",
        "Bo",
        "Cy",
        "Di",
        "NA",
        "",
        ' a,"b"\\\n c ',
        "é𝒱" * 40,
        "x" * 101,
        None,
    ]
    dates = ["2020-01-15"] * 8 + [
        " 2025-09 ",
        "2026-02-28",
        "2027-01",
        "2023-02-30",
        "2020-1-5",
        " ",
        None,
    ]
    therapy_areas = ["Cardiology", "Diabetology", "Oncology"]
    doctor_ids = make_ids(63, 999, None)
    return {
        "dim_month": months,
        "dim_region": sample_rows(
            5,
            zone_name=["North", "South"],
            region_name=names[:7],
            rm_id=[1, 1, 2, None],
        ),
        "dim_product": sample_rows(
            9,
            ta_name=therapy_areas,
            brand_name=names[:7],
            unit_price=[10, 10, 12.5, 12.5, 4, 0],
            launch_date=dates,
            lifecycle_stage=[*schema.LIFECYCLE_STAGES, "decline"],
        ),
        "dim_territory": [{}]
        + sample_rows(
            17,
            region_id=make_ids(4, 1, 99),
            rep_id=make_ids(12, 99, None),
            urbanicity_tier=[*schema.URBANICITY_TIERS * 2, "metro", None],
        ),
        "dim_sales_rep": sample_rows(
            12,
            rm_id=[1, 1, 1, 9, None],
            territory_id=make_ids(12, 99),
            rep_name=names,
            joining_date=dates,
            monthly_call_target=[2, 4, 9, 40, 0, -1, None],
            employment_status=[*schema.EMPLOYMENT_STATUSES, "Active", "Active ", None],
        ),
        "dim_hospital": sample_rows(
            26,
            territory_id=make_ids(18, 99),
            hospital_name=names,
            hospital_type=[*schema.HOSPITAL_TYPES, None],
            bed_count=[8, 40, 200, 0, -1, None],
        ),
        "dim_doctor": sample_rows(
            83,
            hospital_id=make_ids(22, 99, None, None, None),
            territory_id=make_ids(16, 99, *[1] * 8),
            doctor_name=names,
            specialty=["Heart", "Heart", "heart ", "Skin", None],
            years_in_practice=[0, 5, 5, 30, -1, None],
            patient_panel_size=[50, 100, 100, 250, 400, 0, -1, None],
            kol_flag=["True", " yes ", "0", "N", "tbd", "true\n", "", None],
        ),
        "dim_campaign": sample_rows(
            14,
            product_id=make_ids(9, 99),
            channel=[*schema.CHANNELS, *schema.CHANNELS[:2], "Radio"],
            start_month_id=[202501, 202601],
            end_month_id=[202603, 202606, 209912, None],
        ),
        "fact_prescriptions": make_fact_rows(
            schema.PRESCRIPTIONS,
            900,
            doctor_id=doctor_ids + [1, 2, None] * 15,
            product_id=make_ids(8, 1, 1, 99, None),
            units_prescribed=[0, 1, 5, 5, 20, 201, -1, None],
            revenue=[0, 5000, 5000, 5000, 250000, -3, None],
            new_patient_count=[0, 1, 2, 3, None],
        ),
        "fact_competitor_rx": make_fact_rows(
            schema.COMPETITOR_RX,
            500,
            doctor_id=doctor_ids + [1, 2] * 10,
            ta_name=[*therapy_areas * 2, "cardiology", None],
            competitor_units=[0, 5, 15, 200, -1, None],
        ),
        "fact_sales_calls": make_fact_rows(
            schema.CALLS,
            600,
            rep_id=make_ids(11, 99, None),
            doctor_id=doctor_ids + [1, 2] * 15,
            calls_planned=[0, 2, 8, 32767, None],
            calls_made=[0, 0, 2, 4, 8, -1],
        ),
        "fact_marketing_spend": make_fact_rows(
            schema.SPEND,
            500,
            campaign_id=make_ids(13, 99, None),
            product_id=make_ids(9, 99, None),
            region_id=make_ids(5, 99, None),
            spend=[0, 1000, 4000, 12500.5, 50000, -1, None],
            leads=[0, 4, 10, 10, None],
            conversions=[0, 1, 5],
        ),
        "plan_scenario": [
            {"capture_rate": capture, "discount_rate": discount}
            for capture, discount in (
                (0.5, 0.12),
                (0, 0),
                (9, 0.3),
                (-0.1, 0.1),
                (0.5, -1),
            )
        ],
        "plan_rep_cost": sample_rows(
            15,
            annual_rep_cost=[9000, 9000, 70000, 0, -1, None],
            hiring_cost=[0, 500, 500, None],
        ),
    }


HEALTHY_SETTINGS = Settings(
    annual_revenue_target_cr=1.656,
    expected_doctors=16,
    expected_hospitals=1,
    expected_reps=1,
)


def make_healthy_rows() -> dict[str, list[dict]]:
    """Generate a two-year dataset whose first and last months contain every pattern the checks expect.

    Doctor n of 16 is the only doctor in territory n, receives n calls and has a panel of 100 * (17 - n). They
    prescribe 10 + n units of a growing brand and twice that of a declining one in the first month, and 1.5 times
    that of each in the last. Both months total 888 units at 18,650 rupees each. Competitor market share is 50%,
    rising to 75% in the last month in the North zone, which contains the odd-numbered doctors.
    """
    doctors = range(1, 17)
    first = 202407
    last = 202606
    sales = [(n, 1, first, 10 + n) for n in doctors] + [
        (n, 2, first, 20 + 2 * n) for n in doctors
    ]
    sales += [(n, 1, last, (31 + 3 * n) // 2) for n in doctors] + [
        (n, 2, last, (30 + 3 * n) // 2) for n in doctors
    ]
    return {
        "dim_month": calendar(closed=24),
        "dim_region": [{"zone_name": "North"}, {"zone_name": "South"}],
        "dim_product": [
            {"brand_name": stage, "lifecycle_stage": stage}
            for stage in ("Growth", "Decline")
        ],
        "dim_territory": [{"region_id": 2 - n % 2} for n in doctors],
        "dim_doctor": [
            {"territory_id": n, "patient_panel_size": 100 * (17 - n)} for n in doctors
        ],
        "dim_campaign": [
            {"channel": "Print & Conferences"},
            {"channel": "Digital & CME"},
        ],
        "fact_prescriptions": [
            {
                "doctor_id": n,
                "product_id": brand,
                "month_id": month,
                "units_prescribed": qty,
                "revenue": 18_650 * qty,
            }
            for n, brand, month, qty in sales
        ],
        "fact_competitor_rx": [
            {
                "doctor_id": n,
                "month_id": month,
                "competitor_units": (30 + 3 * n) * multiplier,
            }
            for n in doctors
            for month, multiplier in ((first, 1), (last, 3 if n % 2 else 1))
        ],
        "fact_sales_calls": [
            {"doctor_id": n, "calls_planned": n, "calls_made": n} for n in doctors
        ],
        "fact_marketing_spend": [
            {"campaign_id": 1, "spend": 2_000_000, "leads": 1000, "conversions": 200},
            {"campaign_id": 2, "spend": 1_000_000, "leads": 1000, "conversions": 600},
        ],
    }
