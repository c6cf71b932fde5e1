"""Publish a job's output tables atomically.

Spark writes each table to its own folder under ``_versions``. A small manifest,
``_releases/<number>.json``, then lists the folders that make up the current tables. Readers
see either the old release or the new one, a crash leaves the old release current, and a rerun
replaces earlier output without deleting files that a running query may still need.

CSV output is for tools that do not read the manifest, so the current version of a CSV table is stored
at ``<target>/<table>``. Right after the commit, the previous version moves back to ``_versions`` and
the new one takes its place.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxbeat.operators.combine import quote_columns
from rxbeat.session import map_concurrently
from rxbeat.sources.csv_format import read_csv, write_csv
from rxbeat.sources.folders import Folder, Location
from rxbeat.sources.scratch import new_folder

RELEASES = "_releases"
VERSIONS = "_versions"
FileFormat = Literal["parquet", "csv"]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")


class Release:
    """A snapshot of the tables in a target folder, with the publishing job's metadata in ``notes``."""

    def __init__(self, spark: SparkSession, target: Location | None):
        """Open the latest release. Without a ``target``, use a new folder under the scratch root."""
        self.spark = spark
        self.folder = Folder(spark, target or new_folder(spark, "output"))
        manifest_name = self.folder.last_name(f"{RELEASES}/*.json")
        manifest = (
            json.loads(self.folder.read_text(f"{RELEASES}/{manifest_name}"))
            if manifest_name
            else {}
        )
        self.number: int = manifest.get("number", 0)
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for tools that read them without this library."""
        if name not in self.tables:
            raise LookupError(f"no table {name} is published in {self.folder.root}")
        entry = self.tables[name]
        active_version = self._shown_version(name) if entry["format"] == "csv" else None
        return [
            self.folder.path(name if folder == active_version else folder)
            for folder in entry["folders"]
        ]

    def read(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a table, or the folders selected by ``folder_slice``, with the schema it was written with."""
        paths = self.paths(name)[folder_slice]
        entry = self.tables[name]
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return create_empty_df(self.spark, schema)
        if entry["format"] == "csv":
            return read_csv(self.spark, paths, schema)
        # Partition discovery turns folder names below basePath into columns, so use the deepest possible base path.
        table_folder, _, version = entry["folders"][0].partition("/version=")
        base_path = (
            paths[0]
            if len(paths) == 1 and "/" not in version
            else self.folder.path(table_folder)
        )
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return df.select(quote_columns(schema.names))

    def register(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """List folders used only by earlier releases or aborted runs. They can be deleted once their readers finish.

        Folders that a running job is writing for a later release are excluded.
        """
        referenced = {
            folder for entry in self.tables.values() for folder in entry["folders"]
        }
        partially_referenced = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for name in self.tables:
            for version_name in self.folder.names(f"{VERSIONS}/{name}/version=v*"):
                version = f"{VERSIONS}/{name}/{version_name}"
                if version in partially_referenced:
                    candidates += [
                        f"{version}/{partition}"
                        for partition in self.folder.names(f"{version}/*=*")
                    ]
                elif int(re.search(r"\d+", version_name)[0]) <= self.number:
                    candidates.append(version)
        return [
            self.folder.path(folder)
            for folder in candidates
            if folder not in referenced
        ]

    def _shown_version(self, name: str) -> str | None:
        """Return the version currently at a table's fixed path, identified by the name of its empty marker file."""
        marker = self.folder.last_name(f"{name}/_v*")
        return marker and f"{VERSIONS}/{name}/version={marker[1:]}"


class Draft(Release):
    """A target's next, uncommitted release. It reads its own writes; other readers see them after ``commit``."""

    def __init__(
        self, spark: SparkSession, target: Location | None, owner: str | None = None
    ):
        """Start the next release. An incremental job passes ``owner`` to claim exclusive use of the target."""
        super().__init__(spark, target)
        if self.number and self.notes.get("owner") != owner:
            raise ValueError(
                f"{self.folder.root} is in use; {owner or self.notes['owner']} needs its own target"
            )
        if owner:
            self.notes["owner"] = owner

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a new version of a table that replaces the previous one."""
        version = self._new_version(name)
        if file_format == "csv":
            if self.folder.exists(name) and not self._shown_version(name):
                raise FileExistsError(
                    f"{self.folder.path(name)} was not published by a job, so it is not replaced"
                )
            write_csv(df, self.folder.path(version))
            self.folder.create_text(f"{version}/_{version.rpartition('=')[2]}", "")
        else:
            _write_parquet(df, self.folder.path(version), partition_by)
        self._record(name, df, [version], file_format)

    def replace_each(
        self,
        tables: Mapping[str, Callable[[], DataFrame]],
        file_format: FileFormat = "parquet",
    ) -> None:
        """Build and replace several tables concurrently."""
        map_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name](), file_format),
            tables,
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage."""
        version = self._new_version(name)
        _write_parquet(df, self.folder.path(version), partition_by)
        self._record(name, df, [*self._folders(name), version])
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.folder.path(version))
            .select(*df.columns)
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not all(
            folder.rpartition("/")[2].startswith(f"{partition_column}=")
            for folder in self._folders(name)
        ):
            raise ValueError(
                f"{name} in {self.folder.root} is not recorded by partitions of {partition_column}"
            )
        version = self._new_version(name)
        _write_parquet(df, self.folder.path(version), [partition_column])
        written_partitions = self.folder.names(f"{version}/{partition_column}=*")
        unchanged_folders = [
            folder
            for folder in self._folders(name)
            if folder.rpartition("/")[2] not in written_partitions
        ]
        self._record(
            name,
            df,
            unchanged_folders
            + [f"{version}/{partition}" for partition in written_partitions],
        )

    def append_several(
        self,
        columns: Mapping[str, Sequence[str]],
        df: DataFrame,
        routing_column: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append to several tables in one pass. ``routing_column`` holds each row's table, a key of ``columns``."""
        version = self._new_version(next(iter(columns)))
        _write_parquet(df, self.folder.path(version), [routing_column, *partition_by])
        for name, cols in columns.items():
            path = f"{version}/{routing_column}={name}"
            self._record(
                name,
                df.select(*cols),
                self._folders(name) + ([path] if self.folder.exists(path) else []),
            )

    def withdraw(self, name: str, keep_count: int = 0) -> None:
        """Remove all but a table's first ``keep_count`` folders from this release without deleting their files."""
        if name in self.tables:
            self.tables[name]["folders"] = self._folders(name)[:keep_count]

    def commit(self, **notes: Any) -> None:
        """Publish all pending writes. Raises ``FileExistsError`` if a concurrent run committed first."""
        manifest = {
            "number": self.number + 1,
            "tables": self.tables,
            "notes": {**self.notes, **notes},
        }
        self.folder.create_text(
            f"{RELEASES}/{manifest['number']:012d}.json", json.dumps(manifest)
        )
        self.number, self.notes = manifest["number"], manifest["notes"]
        for name, entry in self.tables.items():
            if entry["format"] == "csv" or self.folder.exists(name):
                self._show(
                    name, entry["folders"][0] if entry["format"] == "csv" else None
                )

    def _show(self, name: str, version: str | None) -> None:
        active_version = self._shown_version(name)
        if active_version and active_version != version:
            self.folder.rename(name, active_version)
        if version and active_version != version:
            self.folder.rename(version, name)

    def _folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def _new_version(self, name: str) -> str:
        return f"{VERSIONS}/{name}/version=v{self.number + 1}-{uuid.uuid4().hex[:12]}"

    def _record(
        self,
        name: str,
        df: DataFrame,
        folders: list[str],
        file_format: FileFormat = "parquet",
    ) -> None:
        self.tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }


def publish(
    spark: SparkSession,
    target: Location | None,
    tables: Mapping[str, DataFrame],
    file_format: FileFormat = "parquet",
) -> Release:
    """Write tables concurrently and publish them as one release, replacing existing tables with the same names."""
    draft = Draft(spark, target)
    map_concurrently(
        spark, lambda name: draft.replace(name, tables[name], file_format), tables
    )
    draft.commit()
    return draft


def publish_table(target: Location | None, name: str, df: DataFrame) -> DataFrame:
    """Publish a single Parquet table and read it back."""
    return publish(df.sparkSession, target, {name: df}).read(name)
