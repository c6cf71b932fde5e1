"""Reporting periods derived from the month dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.dates import in_months

MAX_CALENDAR_MONTHS = 12_000

Months = tuple[int, ...]


@dataclass(frozen=True)
class Calendar:
    """All month ids and the ``closed`` (non-forecast) subset, each in ascending order.

    Collecting the ids to the driver makes every period filter a literal predicate, which Spark pushes
    down past a fact table's deduplication and into its file scan.
    """

    months: Months
    closed: Months

    @classmethod
    def from_dimension(cls, months_df: DataFrame) -> Calendar:
        rows = (
            months_df.select("month_id", "is_forecast")
            .orderBy("month_id")
            .take(MAX_CALENDAR_MONTHS + 1)
        )
        if len(rows) > MAX_CALENDAR_MONTHS:
            raise ValueError(
                f"the month dimension has more than {MAX_CALENDAR_MONTHS} rows"
            )
        return cls(
            tuple(row.month_id for row in rows),
            tuple(row.month_id for row in rows if not row.is_forecast),
        )

    @property
    def ttm(self) -> Months:
        """The trailing twelve months (TTM): the last twelve closed months."""
        return self.closed[-12:]

    @property
    def py(self) -> Months:
        """The prior year (PY): the twelve closed months before TTM."""
        return self.closed[-24:-12]

    @property
    def two_years(self) -> Months:
        return self.py + self.ttm

    def year_end(self) -> Column:
        """Return the last month id of the row's period (TTM or PY), or null if the row is in neither."""
        ttm_end = max(self.ttm, default=None)
        py_end = max(self.py, default=None)
        return (
            F.when(in_months(self.ttm), ttm_end)
            .when(in_months(self.py), py_end)
            .cast("bigint")
        )
