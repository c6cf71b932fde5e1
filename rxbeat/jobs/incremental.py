"""Incrementally append monthly deliveries to a fact table, deduplicating on its grain.

A batch is the rows of unloaded files that arrived in one UTC calendar month. Its new rows, invalid rows,
file names and load log entry are committed atomically, so an interrupted load resumes without data loss or
duplicates, and loaded files can be archived at any time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_columns
from rxbeat.functions.dates import in_months, to_month_id, partition_period, utc_date
from rxbeat.operators.cleaning import has_valid_measures
from rxbeat.operators.combine import broadcast_if_small, union_by_name, with_totals
from rxbeat.operators.history import find_matching_rows
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.session import map_concurrently
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import FACTS, PRESCRIPTIONS, Table
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star
from rxbeat.sources.store import Draft

QUARANTINE = "quarantine"
LOAD_LOG = "load_log"
LOADED_FILES = "loaded_files"

_DELIVERY_KEYS = ["file", "arrival_month"]
_COUNT_COLUMNS = ["rows_received", "rows_invalid"]


def _summarize_pending_deliveries(
    draft: Draft, deliveries: DataFrame, fact: Table
) -> DataFrame:
    """Return row counts and arrival time ranges of unloaded data per file, batch and target partition."""
    file_stats = deliveries.groupBy(*_DELIVERY_KEYS, "period").agg(
        F.count("*").alias("rows_received"),
        F.count_if(~has_valid_measures(fact)).alias("rows_invalid"),
        F.unix_micros(F.min("received_at")).alias("first_arrival"),
        F.unix_micros(F.max("received_at")).alias("last_arrival"),
    )
    return (
        file_stats.join(draft.read(LOADED_FILES), _DELIVERY_KEYS, "left_anti")
        if LOADED_FILES in draft.tables
        else file_stats
    )


def _collect_batches(file_stats: DataFrame) -> list[Row]:
    """Collect one row per arrival month, oldest first, with its arrival time range and row count per partition."""
    arrival_bounds = F.min("first_arrival").alias("first_arrival"), F.max(
        "last_arrival"
    ).alias("last_arrival")
    period_stats = file_stats.groupBy("arrival_month", "period").agg(
        *arrival_bounds, *sum_columns("rows_received")
    )
    by_period = F.map_from_entries(
        F.collect_list(F.struct("period", "rows_received"))
    ).alias("rows_by_period")
    return sorted(
        period_stats.groupBy("arrival_month").agg(*arrival_bounds, by_period).collect(),
        key=lambda batch: batch.arrival_month,
    )


def _count_rows_by_period(batches: Sequence[Row]) -> Counter[int]:
    return sum((Counter(batch.rows_by_period) for batch in batches), Counter())


def _filter_batch_rows(
    deliveries: DataFrame, files: DataFrame, batches: Sequence[Row]
) -> DataFrame:
    """Return the rows of the batches' new files. Range filters on ``received_at`` let the scan skip most other data."""
    in_arrival_range = F.lit(False)
    for batch in batches:
        first, last = (
            F.timestamp_micros(F.lit(micros))
            for micros in (batch.first_arrival, batch.last_arrival)
        )
        in_arrival_range |= F.col("received_at").between(first, last)
    return (
        deliveries.filter(in_arrival_range)
        .join(broadcast_if_small(files), _DELIVERY_KEYS, "left_semi")
        .drop("file")
    )


def _insert_new_keys(
    draft: Draft, fact: Table, batch_df: DataFrame, batches: Sequence[Row]
) -> None:
    """Insert valid rows with new keys, deduplicating in one shuffle: existing keys first, then by batch and id."""
    candidates = [
        batch_df.filter(has_valid_measures(fact)).withColumn("is_new", F.lit(True))
    ]
    if fact.name in draft.tables:
        incoming_counts = {
            period: n
            for period, n in _count_rows_by_period(batches).items()
            if period in draft.notes["periods"]
        }
        existing_df = find_matching_rows(
            draft.read(fact.name), batch_df, fact.grain, "period", incoming_counts
        )
        candidates.append(existing_df.select(*fact.grain, F.lit(False).alias("is_new")))
    sort_columns = ["is_new", "arrival_month", fact.key]
    record = F.struct(
        *sort_columns,
        *(
            name
            for name in batch_df.columns
            if name not in (*sort_columns, *fact.grain)
        ),
    )
    deduplicated_df = (
        union_by_name(candidates)
        .groupBy(*fact.grain)
        .agg(F.min(record).alias("winner"))
        .select(*fact.grain, "winner.*")
    )
    draft.append(
        fact.name,
        deduplicated_df.filter("is_new")
        .select(*batch_df.columns)
        .hint("rebalance", "period"),
        ["period"],
    )


def _update_load_log(draft: Draft, fact: Table, month_filter: Column) -> None:
    """Recompute the log entries of the matching arrival months from all their loaded files and stored rows."""
    received = (
        draft.read(LOADED_FILES)
        .filter(month_filter)
        .groupBy("arrival_month")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    stored = draft.read(fact.name).filter(month_filter).groupBy("arrival_month")
    inserted = stored.agg(
        F.count("*").alias("rows_inserted"),
        F.count_distinct("month_id").alias("months_touched"),
    )
    log_entries = [with_totals(received, "arrival_month", inserted)]
    if LOAD_LOG in draft.tables:
        log_entries.append(draft.read(LOAD_LOG).filter(~month_filter))
    draft.replace(LOAD_LOG, union_by_name(log_entries).hint("rebalance"))


def _load_batches(
    draft: Draft,
    fact: Table,
    deliveries: DataFrame,
    file_stats: DataFrame,
    batches: Sequence[Row],
) -> None:
    month_filter = in_months(
        [batch.arrival_month for batch in batches], "arrival_month"
    )
    files = draft.append(
        LOADED_FILES,
        file_stats.filter(month_filter)
        .groupBy(*_DELIVERY_KEYS)
        .agg(*sum_columns(*_COUNT_COLUMNS)),
    )
    batch_df = _filter_batch_rows(deliveries, files.select(*_DELIVERY_KEYS), batches)
    writes = (
        lambda: _insert_new_keys(draft, fact, batch_df, batches),
        lambda: draft.append(
            QUARANTINE, batch_df.filter(~has_valid_measures(fact)).drop("period")
        ),
    )
    map_concurrently(draft.spark, lambda write: write(), writes)
    _update_load_log(draft, fact, month_filter)
    draft.commit(
        periods=sorted(
            {*draft.notes.get("periods", ()), *_count_rows_by_period(batches)}
        )
    )


def load_deliveries(
    deliveries: DataFrame,
    fact: Table,
    target: Location | None = None,
    batches_per_commit: int = 12,
) -> DataFrame:
    """Load raw rows from files not yet in the target, oldest first, and return the load log.

    The ``file`` column identifies each row's source file, whose contents must be immutable. A backlog is
    processed ``batches_per_commit`` batches at a time, with the same result as loading them one by one.
    """
    draft = Draft(
        deliveries.sparkSession, target, owner=f"the incremental load of {fact.name}"
    )
    deliveries = deliveries.withColumns(
        {
            "arrival_month": to_month_id(utc_date("received_at")),
            "period": partition_period(),
        }
    )
    file_stats = pin(_summarize_pending_deliveries(draft, deliveries, fact))
    commits = list(batched(_collect_batches(file_stats), batches_per_commit))
    if not commits and LOAD_LOG not in draft.tables:
        commits = [()]
    for batches in commits:
        _load_batches(draft, fact, deliveries, file_stats, batches)
    return draft.read(LOAD_LOG).select(
        "arrival_month",
        *_COUNT_COLUMNS,
        (F.col("rows_received") - F.col("rows_invalid") - F.col("rows_inserted")).alias(
            "rows_duplicate"
        ),
        "rows_inserted",
        "months_touched",
        F.sum("rows_inserted")
        .over(unpartitioned_window().orderBy("arrival_month"))
        .alias("table_rows"),
    )


def incremental_fact_load(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    batches_per_commit: int = 12,
    fact: str = PRESCRIPTIONS.name,
) -> DataFrame:
    """Append new deliveries to a fact table by arrival month, and return each month's row counts."""
    facts = {table.name: table for table in FACTS}
    if fact not in facts:
        raise ValueError(f"{fact} is none of {', '.join(facts)}")
    deliveries = open_star(spark, source).raw_by_file(facts[fact])
    return load_deliveries(deliveries, facts[fact], target, batches_per_commit)
