"""Upsert restatements into a prescription fact table, keeping the latest valid version of each key.

Audit columns record the release that inserted each row, the release that last updated it and its
previous revenue. Merges are idempotent: one with no new data leaves every row unchanged.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.dates import in_months, partition_period
from rxbeat.operators.cleaning import has_valid_measures
from rxbeat.operators.combine import union_by_name
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.scratch import new_folder
from rxbeat.sources.star import Source, open_star
from rxbeat.sources.store import Draft

DEFAULT_CUT_OFF = datetime(2025, 7, 1, tzinfo=UTC)

_AUDIT_COLUMN_TYPES = {
    "inserted_in": "int",
    "updated_in": "int",
    "replaced_revenue": PRESCRIPTIONS.columns["revenue"],
}


def _merge_versions(versions: DataFrame, release: int) -> DataFrame:
    """Merge stored and incoming versions into the latest row per key. Only stored rows have ``inserted_in`` set."""
    is_stored = F.col("inserted_in").isNotNull()
    is_superseded = F.max("rx_id") > F.max(F.when(is_stored, F.col("rx_id")))
    stored_revenue = F.max(F.when(is_stored, F.col("revenue")))
    merged_df = versions.groupBy(*PRESCRIPTIONS.grain).agg(
        F.max("rx_id").alias("rx_id"),
        *(
            F.max_by(name, "rx_id").alias(name)
            for name in (*PRESCRIPTIONS.measures, "received_at")
        ),
        F.coalesce(F.max("inserted_in"), F.lit(release)).alias("inserted_in"),
        F.when(is_superseded, release)
        .otherwise(F.max("updated_in"))
        .alias("updated_in"),
        F.when(is_superseded, stored_revenue)
        .otherwise(F.max("replaced_revenue"))
        .alias("replaced_revenue"),
    )
    return merged_df.select(
        *PRESCRIPTIONS.columns, *_AUDIT_COLUMN_TYPES, partition_period().alias("period")
    )


def merge_prescriptions(deliveries: DataFrame, target: Location) -> DataFrame:
    """Upsert raw rows into the fact table, and return the table with each row's change type for this merge.

    A stored row is replaced only by a valid row with a higher id. Only the affected month partitions are
    read and rewritten, and the merge is atomic for readers. A target owned by another job is rejected,
    since its fact table keeps the first version of each key rather than the latest.
    """
    draft = Draft(deliveries.sparkSession, target, owner="the restated fact")
    table_name = PRESCRIPTIONS.name
    valid_df = deliveries.filter(has_valid_measures(PRESCRIPTIONS))
    versions = [
        valid_df.withColumns(
            {
                column: F.lit(None).cast(data_type)
                for column, data_type in _AUDIT_COLUMN_TYPES.items()
            }
        )
    ]
    if table_name in draft.tables:
        affected_periods = valid_df.agg(F.collect_set(partition_period())).first()[0]
        versions.append(
            draft.read(table_name).filter(in_months(affected_periods, "period"))
        )
    draft.replace_partitions(
        table_name,
        _merge_versions(union_by_name(versions), draft.number + 1).hint(
            "rebalance", "period"
        ),
        "period",
    )
    draft.commit()

    is_inserted = F.col("inserted_in") == draft.number
    is_updated = F.col("updated_in") == draft.number
    change_kind = (
        F.when(is_inserted, "inserted").when(is_updated, "updated").otherwise("kept")
    )
    previous_revenue = F.when(
        is_inserted | is_updated, F.col("replaced_revenue")
    ).otherwise(F.col("revenue"))
    return draft.read(table_name).select(
        "rx_id",
        *PRESCRIPTIONS.grain,
        *PRESCRIPTIONS.measures,
        change_kind.alias("change_kind"),
        previous_revenue.alias("previous_revenue"),
    )


def restatement_upsert(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Load prescriptions received before ``cut_off``, upsert the rest, and return each row with its change type."""
    target = target or new_folder(spark, "restatements")
    deliveries = open_star(spark, source).raw(PRESCRIPTIONS)
    before_cut_off = F.col("received_at") < F.lit(cut_off)
    merge_prescriptions(deliveries.filter(before_cut_off), target)
    return merge_prescriptions(deliveries.filter(~before_cut_off), target)
