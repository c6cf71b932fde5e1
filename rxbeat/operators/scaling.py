"""Feature scaling. Each operator reads its input more than once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import ratio
from rxbeat.operators.combine import join_null_safe, with_group_stats


def with_min_max(frame: DataFrame, name: str, column: str) -> DataFrame:
    """Add ``column`` min-max scaled to [0, 1]. A constant column scales to 0.5, and nulls are preserved."""
    value = F.col(column).cast("double")
    stats_df = with_group_stats(
        frame, (), _low=F.min(value), _range=F.max(value) - F.min(value)
    )
    scaled = F.coalesce(ratio(value - F.col("_low"), "_range"), F.lit(0.5))
    return stats_df.select(
        *frame.columns, F.when(value.isNotNull(), scaled).alias(name)
    )


def with_z_scores(
    frame: DataFrame,
    columns: Mapping[str, str],
    within: Sequence[str] = (),
    *,
    sample: bool = False,
) -> DataFrame:
    """Add a z-score for each ``{new name: column}``, using the population or sample standard deviation.

    The score is 0 in a group whose values are all equal, and null where the value is null.
    """
    stddev = F.stddev_samp if sample else F.stddev_pop
    stats, z_scores = {}, []
    for name, column in columns.items():
        mean_col = f"_mean_{name}"
        stddev_col = f"_spread_{name}"
        # Floating-point error can give constant values a non-zero standard deviation, so compare min and max.
        stats |= {
            mean_col: F.avg(column),
            stddev_col: F.when(F.min(column) < F.max(column), stddev(column)),
        }
        z_score = F.coalesce(
            ratio(F.col(column) - F.col(mean_col), stddev_col), F.lit(0.0)
        )
        z_scores.append(F.when(F.col(column).isNotNull(), z_score).alias(name))
    return with_group_stats(frame, within, **stats).select(*frame.columns, *z_scores)


def with_softmax(
    frame: DataFrame, name: str, column: str, within: Sequence[str]
) -> DataFrame:
    """Add the softmax of ``column`` within each group. The group maximum is subtracted to avoid overflow."""
    weight = F.exp(F.col(column) - F.col("_peak"))
    grouped = with_group_stats(frame, within, _peak=F.max(column)).groupBy(
        *within, "_peak"
    )
    joined_df = join_null_safe(
        frame, grouped.agg(F.sum(weight).alias("_total")), within, "left"
    )
    return joined_df.select(*frame.columns, (weight / F.col("_total")).alias(name))
