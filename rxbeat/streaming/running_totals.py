"""Incrementally maintain an aggregate of cleaned facts with late, duplicate and out-of-order rows.

A row with a lower id can arrive at any time and supersede the current row for its grain, so state can
never be evicted by a watermark. It is therefore stored in a table sorted by month, not as streaming state.
Each batch looks up the affected doctor-months, aggregates them before and after adding its own rows,
and applies the delta to the totals. Rows whose doctor, brand or month is not known yet are held in a
pending table and retried on every run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.dates import in_months
from rxbeat.operators.cleaning import deduplicate_by_grain
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.history import find_matching_rows
from rxbeat.operators.layout import Layout, by_grain
from rxbeat.sources.folders import Location
from rxbeat.sources.periods import Months
from rxbeat.sources.scratch import pin
from rxbeat.sources.store import Draft
from rxbeat.streaming.feeds import consume_feed

SEEN_ROWS = "seen_rows"
PENDING_ROWS = "waiting_rows"
# Each batch appends a folder of seen rows. This many folders of one generation are compacted into one of the next.
MERGED_FOLDERS = 20

_DOCTOR_MONTH_KEYS = ("doctor_id", "month_id")


@dataclass(frozen=True)
class RunningTotals:
    """A persisted table ``name`` of ``measures`` by ``keys``, using the row with the lowest ``row_id`` per ``grain``.

    The feed must contain valid rows. ``enrich`` adds dimension columns, with nulls for unmatched rows. A row
    is included once all its keys are non-null and it falls within ``months``; its keys are then fixed. The
    measures must be additive across doctors and months, like sums and distinct doctor counts. ``finish``
    adds non-additive columns, such as percentages. Rows are passed to ``enrich`` in ``layout``.
    """

    name: str
    grain: tuple[str, ...]
    keys: tuple[str, ...]
    measures: tuple[Column, ...]
    months: Months
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals
    layout: Layout = by_grain

    def update(self, feed: DataFrame, target: Location | None) -> DataFrame:
        """Retry pending rows, process files added since the last run, and return the updated table."""
        owner = f"the stream {self.name}"
        draft = Draft(feed.sparkSession, target, owner)
        if PENDING_ROWS in draft.tables:
            pending_df = draft.read(PENDING_ROWS)
            draft.withdraw(PENDING_ROWS)
            self._apply(draft, pending_df)
            draft.commit()
        return consume_feed(feed, draft.folder.root, owner, self._apply).read(self.name)

    def _apply(self, draft: Draft, batch: DataFrame) -> None:
        """Write one batch of rows and update the totals."""
        self._merge_folders(draft)
        num_folders = len(draft.notes.get("generations", ()))
        is_eligible = in_months(self.months) & F.expr(
            " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        )
        self._store(
            draft,
            self.enrich(self._cleaned(batch)),
            is_eligible,
            batch.columns,
            generation=0,
        )
        seen = draft.read(SEEN_ROWS, slice(num_folders))
        incoming = draft.read(SEEN_ROWS, slice(num_folders, None))
        totals = (
            self._updated(draft.read(self.name), seen, incoming)
            if num_folders
            else self._summary(incoming)
        )
        draft.replace(self.name, self.finish(totals))

    def _merge_folders(self, draft: Draft) -> None:
        """Compact the latest folders when their generation is full. Older, larger folders are not rewritten."""
        while (
            len(latest := draft.notes.get("generations", [])[-MERGED_FOLDERS:])
            == MERGED_FOLDERS
        ):
            if latest[0] != latest[-1]:
                return
            retained = draft.notes["generations"] = draft.notes["generations"][
                :-MERGED_FOLDERS
            ]
            rows = self._cleaned(
                draft.read(SEEN_ROWS, slice(len(retained), None))
            ).hint("rebalance", "month_id")
            draft.withdraw(SEEN_ROWS, len(retained))
            self._store(
                draft,
                rows,
                F.lit(True),
                draft.read(PENDING_ROWS).columns,
                latest[0] + 1,
            )

    @staticmethod
    def _store(
        draft: Draft,
        rows: DataFrame,
        counts: Column,
        input_columns: list[str],
        generation: int,
    ) -> None:
        routed_df = rows.withColumn(
            "destination", F.when(counts, SEEN_ROWS).otherwise(PENDING_ROWS)
        )
        routed_df = routed_df.sortWithinPartitions(
            "destination", "month_id", "doctor_id"
        )
        draft.append_several(
            {SEEN_ROWS: rows.columns, PENDING_ROWS: input_columns},
            routed_df,
            "destination",
        )
        draft.notes["generations"] = [*draft.notes.get("generations", ()), generation][
            : len(draft.paths(SEEN_ROWS))
        ]

    def _updated(
        self, totals: DataFrame, seen: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        # Seen rows are limited to months in the calendar, which bounds the size of this collect.
        month_counts = dict(incoming.groupBy("month_id").count().collect())
        matched_df = pin(
            find_matching_rows(
                seen, incoming, _DOCTOR_MONTH_KEYS, "month_id", month_counts
            )
        )
        before_df = self._summary(self._cleaned(matched_df))
        after_df = self._summary(self._cleaned(matched_df.unionByName(incoming)))
        fields = [field for field in after_df.schema if field.name not in self.keys]
        retractions_df = before_df.withColumns(
            {field.name: -F.col(field.name) for field in fields}
        )
        grouped = union_by_name(
            [totals.select(*after_df.columns), after_df, retractions_df]
        ).groupBy(*self.keys)
        return grouped.agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in fields
            )
        )

    def _cleaned(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_grain(rows, self.grain, "row_id", layout=self.layout)

    def _summary(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.measures)
