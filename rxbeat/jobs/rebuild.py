"""Scheduled, resumable pipeline that cleans, validates and loads, with a quality gate before the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.jobs.processing import publish_processed, row_counts, validate
from rxbeat.jobs.warehouse import warehouse_load
from rxbeat.operators.combine import create_literal_df
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import new_folder
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft


class RunLog:
    """Stage results across all attempts of one run. Each result is persisted before the next stage starts."""

    def __init__(self, spark: SparkSession, target: Location, run: str):
        self._draft = Draft(spark, target, owner="the log of the rebuild")
        # Clear the previous run's entries first, since its tables are about to be overwritten.
        if self._draft.notes.get("run") != run:
            self._draft.commit(run=run, entries=[])
        self._entries: list[dict] = self._draft.notes["entries"]
        self.attempt = 1 + max((entry["attempt"] for entry in self._entries), default=0)

    def earlier_count(self, stage: str) -> int | None:
        """Return the stage's recorded row count, or None if it has not completed in this run."""
        counts = (
            entry["row_count"] for entry in self._entries if entry["stage"] == stage
        )
        return next((count for count in counts if count is not None), None)

    def record(self, stage: str, status: str, row_count: int | None) -> None:
        self._entries.append(
            {
                "attempt": self.attempt,
                "stage": stage,
                "status": status,
                "row_count": row_count,
            }
        )
        self._draft.commit(entries=self._entries)

    def as_frame(self) -> DataFrame:
        schema = "attempt int, stage string, status string, row_count bigint"
        return create_literal_df(self._draft.spark, self._entries, schema)


def _total(counts: DataFrame, column: str) -> int:
    return counts.agg(F.sum(column)).first()[0]


def rebuild(
    spark: SparkSession,
    source: Source,
    target: Location,
    *,
    load: bool = True,
    waive_gate: bool = False,
    run_id: str = "",
) -> DataFrame:
    """Execute one attempt of a run and return the run log, including earlier attempts.

    The stages publish to ``processed``, ``quality`` and ``warehouse`` under ``target``. Any failed
    check blocks the load unless the quality gate is waived. A run is identified by the fingerprint of the
    source and settings plus ``run_id``: a retry, even on a later day, reuses completed stages, and any
    change to these starts a new run. ``row_count`` is the number of rows written for clean and load, and
    the number of failed checks for validate.
    """
    star = open_star(spark, source, strict=True)
    log = RunLog(spark, f"{target}/run_log", f"{star.fingerprint()} {run_id}")

    if (row_count := log.earlier_count("clean")) is None:
        log.record(
            "clean",
            "done",
            _total(
                row_counts(publish_processed(star, f"{target}/processed")), "row_count"
            ),
        )
    else:
        log.record("clean", "reused", row_count)
    processed = Star.open(spark, f"{target}/processed", star.settings)

    failure_count = log.earlier_count("validate")
    status = "reused"
    if failure_count is None:
        _, failed_checks = validate(processed, f"{target}/quality")
        failure_count, status = len(failed_checks), "done"
    if failure_count:
        status = "waived" if waive_gate else "failed"
    log.record("validate", status, failure_count)

    if (row_count := log.earlier_count("load")) is not None:
        log.record("load", "reused", row_count)
    elif load and status != "failed":
        log.record(
            "load",
            "done",
            _total(
                warehouse_load(spark, processed, f"{target}/warehouse"), "rows_loaded"
            ),
        )
    else:
        log.record("load", "skipped", None)
    return log.as_frame()


def daily_rebuild(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Run the rebuild with the quality gate enforced, rerun it with the gate waived, and return the log of both.

    Intended for schedules that must always load the warehouse: a gate failure is logged first, and the
    rerun reuses completed stages. Use ``rebuild`` if a gate failure must block the load.
    """
    star = open_star(spark, source, strict=True)
    target = target or new_folder(spark, "rebuild")
    rebuild(spark, star, target)
    return rebuild(spark, star, target, waive_gate=True)
