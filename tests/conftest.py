"""Shared fixtures: a Spark session, sample datasets and generated test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rxbeat import build_session
from tests import factory

# Force large-scale query plans on small data: multiple partitions and no automatic broadcast joins.
AT_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "2m",
        # The tests run many tiny queries, so the optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory for sessions that share the SparkContext but have their own SQL config."""

    def create_session(options: dict[str, str]):
        session = spark.newSession()
        for name, value in options.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def at_scale(session_with):
    """A session with large-scale query plans and a non-UTC time zone."""
    return session_with(AT_SCALE_CONFIG)


@pytest.fixture(scope="session")
def sample() -> Path:
    """The sample extracts with 1,500 doctors."""
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Small edge-case extracts with many ties, nulls, orphan keys, duplicates and out-of-order rows."""
    return factory.write_star(
        tmp_path_factory.mktemp("awkward"), **factory.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def silent(tmp_path_factory) -> Path:
    """Extracts with empty fact tables and one row in each dimension except the calendar."""
    return factory.write_star(tmp_path_factory.mktemp("silent"))


@pytest.fixture
def extracts(tmp_path_factory):
    """Return a factory that writes raw extracts from a few rows per table; see ``factory.write_star``."""
    return lambda **tables: factory.write_star(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture(scope="session")
def healthy(tmp_path_factory) -> Path:
    """Extracts that pass every check under ``factory.HEALTHY_SETTINGS``."""
    return factory.write_star(
        tmp_path_factory.mktemp("healthy"), **factory.make_healthy_rows()
    )
