"""Fault injection helpers that simulate commit failures and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession

from rxbeat.sources.store import Draft


class Outage(Exception):
    """A failure injected by a test."""


@contextmanager
def outage_at_commit(
    number: int, *, after: bool = False, noting: str | None = None
) -> Iterator[None]:
    """Inject a failure just before commit ``number`` takes effect, or just after it if ``after`` is set.

    If ``noting`` is given, only commits whose notes include that key are counted.
    """
    original_commit = Draft.commit
    commit_counter = count(1)

    def commit_with_failure(draft: Draft, **notes: object) -> None:
        should_fail = (noting is None or noting in notes) and next(
            commit_counter
        ) == number
        if after or not should_fail:
            original_commit(draft, **notes)
        if should_fail:
            raise Outage("staged outage")

    with patch.object(Draft, "commit", commit_with_failure):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
