"""Exact quantiles from a distributed histogram.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. This module
counts each value first, computes cumulative counts with ``rank_rows``, and keeps only the two
values on either side of each quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.operators.combine import explode_records
from rxbeat.operators.ranking import rank_rows


def _histogram(
    df: DataFrame, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values of each column, with ``running_count`` and ``total_count``."""
    records = [
        {"_measure": i, "_value": F.col(name).cast("double")}
        for i, name in enumerate(columns)
    ]
    unpivoted_df = explode_records(df, records, within).filter(
        F.col("_value").isNotNull()
    )
    counts = unpivoted_df.groupBy(*within, "_measure", "_value").count()
    return rank_rows(counts, "_value", within=[*within, "_measure"], running=["count"])


def _min_value_where(measure_index: int, condition: Column) -> Column:
    return F.min(
        F.when((F.col("_measure") == measure_index) & condition, F.col("_value"))
    )


def compute_quantiles(
    df: DataFrame, within: Sequence[str] = (), **quantiles: tuple[str, float]
) -> DataFrame:
    """Compute each ``name=(column, fraction)`` quantile, returning one row per group or a single row if ungrouped.

    Quantiles use linear interpolation and ignore nulls.
    """
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    agg_exprs = []
    for name, (column, fraction) in quantiles.items():
        measure_index = columns.index(column)
        position = (F.col("total_count") - 1) * fraction
        lower = _min_value_where(
            measure_index, F.col("running_count") > F.floor(position)
        )
        upper = _min_value_where(
            measure_index, F.col("running_count") > F.ceil(position)
        )
        weight = F.max(
            F.when(F.col("_measure") == measure_index, position - F.floor(position))
        )
        agg_exprs.append((lower + weight * (upper - lower)).alias(name))
    return _histogram(df, columns, within).groupBy(*within).agg(*agg_exprs)


def compute_tier_upper_bounds(
    df: DataFrame, columns: Sequence[str], num_tiers: int
) -> DataFrame:
    """Return one row with a ``<column>_ceilings`` array per column: the upper bound of every tier except the last.

    Tiers are equal-frequency bins, except that tied values are all assigned to the lowest tier that
    any of them falls in.
    """
    conditions = [
        F.col("running_count") * num_tiers >= F.col("total_count") * tier
        for tier in range(1, num_tiers)
    ]
    upper_bounds = [
        F.array(
            *(_min_value_where(measure_index, condition) for condition in conditions)
        ).alias(f"{name}_ceilings")
        for measure_index, name in enumerate(columns)
    ]
    return _histogram(df, columns, ()).agg(*upper_bounds)
