"""Access a star schema dataset independently of its storage format."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_columns
from rxbeat.functions.dates import in_months
from rxbeat.operators.cleaning import clean_table
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.layout import Layout, by_grain, by_month
from rxbeat.session import map_concurrently
from rxbeat.settings import Settings
from rxbeat.sources import schema
from rxbeat.sources.extracts import resolve_extract_name, read_extract, with_source_file
from rxbeat.sources.folders import Folder, Location
from rxbeat.sources.normalised import fold_lists, is_normalised, read_dumped
from rxbeat.sources.periods import Calendar, Months
from rxbeat.sources.schema import Table
from rxbeat.sources.scratch import stage
from rxbeat.sources.store import RELEASES, Release


class Star:
    """The twelve star schema tables as lazy DataFrames, together with the job settings.

    Accessors return cleaned rows, except for ``raw`` and ``raw_by_file``. Raw extracts are cleaned on read,
    costing one shuffle per fact table; tables listed in ``cleaned`` are already processed and are only scanned.
    ``folder`` is the landing folder for raw extracts, if there is one. If the source is a normalised dump,
    ``dumped`` reads its files as is, including code lists. ``in_month_ranges`` indicates that each fact
    table's files are range-partitioned by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[Table], DataFrame],
        *,
        cleaned: Collection[Table] = (),
        settings: Settings | None = None,
        folder: Folder | None = None,
        dumped: Callable[[Table], DataFrame] | None = None,
        in_month_ranges: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.dumped = dumped
        self.in_month_ranges = in_month_ranges
        self.settings = settings or Settings()
        self._read = read_table
        self._cleaned = frozenset(cleaned)
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: Location,
        settings: Settings | None = None,
        *,
        strict: bool = False,
    ) -> Star:
        """Open a published release, a normalised dump, or raw ``<table>.parquet`` or ``<table>.csv`` extracts.

        Spark reads a column missing from a Parquet file as null. With ``strict``, it is an error instead.
        """
        folder = Folder(spark, location)
        if folder.exists(RELEASES):
            return cls.from_release(Release(spark, location), settings)
        if is_normalised(folder):
            read_dump = partial(read_dumped, spark, folder)
            return cls(
                spark,
                partial(fold_lists, read_dump),
                settings=settings,
                dumped=read_dump,
            )
        return cls(
            spark,
            partial(read_extract, spark, folder, strict=strict),
            settings=settings,
            folder=folder,
        )

    @classmethod
    def from_release(cls, release: Release, settings: Settings | None = None) -> Star:
        """Open a release as a snapshot, isolated from later releases of the same target."""
        cleaned = schema.TABLES if release.notes.get("cleaned") else ()
        return cls(
            release.spark,
            lambda table: release.read(table.name),
            cleaned=cleaned,
            settings=settings,
            in_month_ranges=release.notes.get("in_month_ranges", False),
        )

    def raw(self, table: Table) -> DataFrame:
        """Return a table as stored, without cleaning."""
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def raw_by_file(self, fact: Table) -> DataFrame:
        """Return a fact table as stored, with each row's source ``file``."""
        return (
            fold_lists(self.dumped, fact, keep_file=True)
            if self.dumped
            else with_source_file(self.raw(fact))
        )

    def table(
        self, table: Table, months: Months | None = None, layout: Layout = by_grain
    ) -> DataFrame:
        """Return a cleaned table, optionally filtered to ``months``. Cleaning partitions raw facts by ``layout``."""
        df = (
            self.raw(table)
            if months is None
            else self.raw(table).filter(in_months(months))
        )
        return df if table in self._cleaned else clean_table(df, table, layout)

    @property
    def is_processed(self) -> bool:
        return self._cleaned.issuperset(schema.TABLES)

    def planning_input(
        self, table: Table, location: Location | None = None
    ) -> DataFrame | None:
        """Read a finance planning table from ``location`` if given, otherwise from the landing folder if present."""
        folder = Folder(self.spark, location) if location else self.folder
        if location or folder and folder.exists(resolve_extract_name(folder, table)):
            return read_extract(self.spark, folder, table, strict=True)
        return None

    def fingerprint(self) -> str:
        """Return a digest of the settings, every dimension row, and every fact file with its row count."""

        def hash_rows(table: Table) -> DataFrame:
            df = (
                self.raw_by_file(table).groupBy("file").count()
                if table.is_fact
                else self.raw(table)
            )
            return df.select(
                F.xxhash64(F.lit(table.name), F.to_json(F.struct("*"))).alias("hash")
            )

        total = (
            union_by_name(map(hash_rows, schema.TABLES))
            .agg(F.sum(F.col("hash").cast("decimal(38,0)")))
            .first()[0]
        )
        return hashlib.sha256(f"{total} {self.settings}".encode()).hexdigest()

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Star:
        """Return a copy of this dataset with the given fact tables replaced by already cleaned DataFrames."""
        new_star = Star(
            self.spark,
            lambda table: overrides[table] if table in overrides else self.raw(table),
            cleaned=self._cleaned.union(overrides),
            settings=self.settings,
        )
        new_star.calendar = self.calendar
        return new_star

    def with_facts(
        self, facts: Collection[Table], build_fact: Callable[[Table], DataFrame]
    ) -> Star:
        """Return a copy with ``facts`` replaced by the cleaned output of ``build_fact``, materialised once."""
        staged_dfs = map_concurrently(
            self.spark, lambda fact: stage(build_fact(fact)), facts
        )
        return self.replacing(dict(zip(facts, staged_dfs, strict=True)))

    def staged(self, *facts: Table, months: Months | None = None) -> Star:
        """Clean and materialise raw fact tables for a job that reads them repeatedly and needs only ``months``."""
        raw_facts = [fact for fact in facts if fact not in self._cleaned]
        return self.with_facts(
            raw_facts,
            lambda fact: self.table(fact, months, by_month).drop(
                fact.key, "received_at"
            ),
        )

    def summed_by_year(self, *facts: Table, ttm_only: Collection[Table] = ()) -> Star:
        """Pre-aggregate ``facts`` to TTM and PY totals, and ``ttm_only`` to TTM totals.

        Each total is assigned to the last month of its period. A report that needs only those
        yearly totals gets the same result from far fewer rows.
        """
        calendar = self.calendar

        def aggregate_by_year(fact: Table) -> DataFrame:
            df = self.table(
                fact, calendar.ttm if fact in ttm_only else calendar.two_years
            )
            group_keys = [
                name
                for name in fact.columns
                if name not in (fact.key, "received_at", *fact.measures)
            ]
            return (
                df.withColumn("month_id", calendar.year_end())
                .groupBy(*group_keys)
                .agg(*sum_columns(*fact.measures))
            )

        return self.with_facts([*facts, *ttm_only], aggregate_by_year)

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.from_dimension(self.months)

    def prescriptions(self, months: Months | None = None) -> DataFrame:
        return self.table(schema.PRESCRIPTIONS, months)

    def competitor_rx(self, months: Months | None = None) -> DataFrame:
        return self.table(schema.COMPETITOR_RX, months)

    def calls(self, months: Months | None = None) -> DataFrame:
        return self.table(schema.CALLS, months)

    def spend(self, months: Months | None = None) -> DataFrame:
        return self.table(schema.SPEND, months)

    @cached_property
    def months(self) -> DataFrame:
        return self.table(schema.MONTH)

    @cached_property
    def closed_months(self) -> DataFrame:
        return self.months.filter("NOT is_forecast")

    @cached_property
    def regions(self) -> DataFrame:
        return self.table(schema.REGION)

    @cached_property
    def products(self) -> DataFrame:
        return self.table(schema.PRODUCT)

    @cached_property
    def territories(self) -> DataFrame:
        return self.table(schema.TERRITORY)

    @cached_property
    def reps(self) -> DataFrame:
        return self.table(schema.REP)

    @cached_property
    def hospitals(self) -> DataFrame:
        return self.table(schema.HOSPITAL)

    @cached_property
    def doctors(self) -> DataFrame:
        return self.table(schema.DOCTOR)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table(schema.CAMPAIGN)

    @cached_property
    def placed_territories(self) -> DataFrame:
        """Territories inner-joined to regions, adding the region and zone names."""
        return self.territories.join(
            self.regions.select("region_id", "region_name", "zone_name"), "region_id"
        )

    @cached_property
    def placed_doctors(self) -> DataFrame:
        """Doctors inner-joined to their territory and region attributes."""
        return self.doctors.join(self.placed_territories, "territory_id")


Source = Location | Star


def open_star(spark: SparkSession, source: Source, *, strict: bool = False) -> Star:
    """Resolve a report or job input to a ``Star``: open a folder, or return an existing ``Star`` unchanged."""
    return (
        source if isinstance(source, Star) else Star.open(spark, source, strict=strict)
    )
