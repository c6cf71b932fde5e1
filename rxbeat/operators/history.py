"""Find existing rows that match incoming rows, without shuffling the full history."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.dates import in_months
from rxbeat.operators.combine import join_null_safe

# About 100 MB as a hash table, for composite keys of three ids.
MAX_BROADCAST_KEYS = 1_000_000


def find_matching_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    month: str,
    incoming_counts: Mapping[int, int],
) -> DataFrame:
    """Return the existing rows that match an incoming row on ``keys``, using null-safe equality.

    ``incoming_counts`` maps values of the ``month`` column to incoming row counts; only those months
    are searched. Nearly every month receives a few late-arriving rows. Keys for the lowest-volume
    months are broadcast, up to ``MAX_BROADCAST_KEYS`` in total, so those months need only a scan.
    The remaining months use a shuffle join.
    """
    months = sorted(incoming_counts, key=incoming_counts.get)
    cutoff = bisect_right(
        list(accumulate(incoming_counts[month_id] for month_id in months)),
        MAX_BROADCAST_KEYS,
    )
    is_broadcast_month = in_months(months[:cutoff], month)
    is_shuffle_month = in_months(months[cutoff:], month)
    broadcast_keys = F.broadcast(incoming_df.filter(is_broadcast_month).select(*keys))
    shuffle_keys = incoming_df.filter(is_shuffle_month).select(*keys).distinct()
    return join_null_safe(
        existing_df.filter(is_broadcast_month), broadcast_keys, keys, "left_semi"
    ).unionByName(
        join_null_safe(
            existing_df.filter(is_shuffle_month), shuffle_keys, keys, "left_semi"
        )
    )
