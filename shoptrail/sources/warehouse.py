"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be overwritten while being read, and an interrupted overwrite leaves partial data.
Each write therefore goes to a new directory and is committed by a small version file (a manifest)
listing the directories that make up the table::

    events/write=3f9c.../event_month=2019-10/part-00000.parquet
    events/_versions/0000000007.json

The manifest also records which batches have been applied. Committing the data and batch IDs
together makes every job safe to rerun. Each table supports a single writer at a time.
Multi-table commits become visible once an empty commit marker is created in ``_releases``.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.sources.folders import Folder, ManagedFolders

# Tables that have this column are partitioned by it.
MONTH = "event_month"

# Maps each source to the ID of its last batch applied to a table.
Batches = Mapping[str, int]

_VERSION_FILES = "[0-9]*.json"
_RELEASES = "_releases"


@dataclass(frozen=True)
class Snapshot:
    """The data directories that make up a published table version or a staged write."""

    table: Folder
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    batches: Batches = field(default_factory=dict)
    version: int = 0

    @property
    def months(self) -> list[str]:
        """The sorted month partition values."""
        return sorted(
            {_parse_partition_month(folder) for folder in self.folders} - {None}
        )

    def folders_of(self, months: Collection[str] | None = None) -> list[str]:
        """Return the data directories, optionally filtered to ``months``."""
        return [
            folder
            for folder in self.folders
            if months is None or _parse_partition_month(folder) in months
        ]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the snapshot. If ``months`` is given, other partitions are pruned before file listing."""
        spark = self.table.spark
        paths = [(self.table / folder).path for folder in self.folders_of(months)]
        if not paths:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return spark.range(0).select(null_columns)
        reader = spark.read.schema(self.schema).option("basePath", self.table.path)
        return reader.parquet(*paths).select(self.schema.names)


def _parse_partition_month(folder: str) -> str | None:
    return folder.partition(f"/{MONTH}=")[2] or None


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


class Table:
    """A versioned warehouse table. Reads fall back to ``seed_df`` until the first version is published."""

    def __init__(
        self,
        root: Folder,
        name: str,
        managed_folders: ManagedFolders,
        seed_df: DataFrame | None = None,
    ):
        self.folder = root / name
        self._own = managed_folders
        self._starting_rows = seed_df
        self._versions = self.folder / "_versions"
        self._releases = root / _RELEASES
        self._seen_version = 0

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if there is none."""
        for version in range(self._last_version(), 0, -1):
            manifest = json.loads(self._versions.read_text(_version_file(version)))
            commit_marker = manifest.pop("awaits", None)
            if commit_marker is None or self._releases.has(commit_marker):
                return Snapshot(
                    self.folder,
                    **{**manifest, "schema": StructType.fromJson(manifest["schema"])},
                )
        return Snapshot(self.folder)

    def exists(self) -> bool:
        """Return whether the table has seed data or a published version."""
        return self._starting_rows is not None or self.current().version > 0

    def includes(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a batch has already been applied. A one-off load is batch 0 of its own source."""
        return self.current().batches.get(source, -1) >= batch_id

    def months(self) -> list[str]:
        """Return the sorted months that contain data."""
        snapshot = self.current()
        if snapshot.version > 0:
            return snapshot.months
        return sorted(
            month for (month,) in self.read().select(MONTH).distinct().collect()
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current data, optionally filtered to ``months``. Later commits don't affect the result."""
        snapshot = self.current()
        if snapshot.version > 0:
            return snapshot.read(months)
        if self._starting_rows is None:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        if months is None:
            return self._starting_rows
        return self._starting_rows.filter(F.col(MONTH).isin(list(months)))

    def draft(self, df: DataFrame, batches: Batches | None = None) -> Snapshot:
        """Stage ``df`` without exposing it to readers, so it can be validated before ``publish``."""
        write_dir = self._own.new(self.folder, "write=")
        if MONTH in df.columns:
            df.write.partitionBy(MONTH).parquet(write_dir.path)
            folders = [
                f"{write_dir.name}/{partition}"
                for partition in write_dir.names(f"{MONTH}=*")
            ]
        else:
            df.write.parquet(write_dir.path)
            folders = [write_dir.name]
        return Snapshot(self.folder, df.schema.toNullable(), folders, batches or {})

    def discard(self, staged: Snapshot) -> None:
        """Delete a snapshot staged by this run that won't be published."""
        for folder in staged.folders:
            self._own.remove(self.folder / folder)

    def publish(self, staged: Snapshot, awaits: str | None = None) -> None:
        """Commit a staged snapshot, replacing both the table's data and its applied batch IDs."""
        version = self._last_version() + 1
        manifest = {
            "version": version,
            "awaits": awaits,
            "schema": staged.schema.jsonValue(),
            "folders": list(staged.folders),
            "batches": dict(staged.batches),
        }
        self._versions.create_text(
            _version_file(version), json.dumps(manifest, indent=1)
        )

    def exchange(
        self, base: Snapshot, replaced_folders: Collection[str], staged: Snapshot
    ) -> None:
        """Commit the staged data and batch IDs on top of ``base``, dropping ``replaced_folders``."""
        if self.current().version != base.version:
            raise FileExistsError(f"{self.folder.path} was changed by another writer")
        new_columns = [
            column for column in staged.schema if column.name not in base.schema.names
        ]
        folders = [
            *(folder for folder in base.folders if folder not in replaced_folders),
            *staged.folders,
        ]
        batches = {**base.batches, **staged.batches}
        self.publish(
            Snapshot(
                self.folder, StructType([*base.schema, *new_columns]), folders, batches
            )
        )

    def replace(self, df: DataFrame, batches: Batches | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data, read back from storage."""
        staged = self.draft(df, batches)
        self.publish(staged)
        return staged.read()

    def update(self, df: DataFrame, batches: Batches | None = None) -> DataFrame:
        """Like ``replace``, but preserve the applied batch IDs. Use for data derived from this table."""
        return self.replace(df, {**self.current().batches, **(batches or {})})

    def append(self, df: DataFrame, batches: Batches | None = None) -> None:
        """Append ``df`` without rewriting existing data."""
        self.replace_months(df, (), batches)

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[str] | None = None,
        batches: Batches | None = None,
    ) -> None:
        """Write ``df`` and drop the existing ``months`` partitions, by default those present in ``df``."""
        if self._starting_rows is not None and self.current().version == 0:
            self.replace(self._starting_rows)
        snapshot = self.current()
        staged = self.draft(df, batches)
        self.exchange(
            snapshot,
            snapshot.folders_of(staged.months if months is None else months),
            staged,
        )

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        months: Collection[str],
        batches: Batches | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_columns``, rewriting only the ``months`` partitions."""
        unmatched_df = (
            self.read(months).join(df, list(key_columns), "left_anti")
            if self.exists()
            else None
        )
        merged_df = df if unmatched_df is None else df.unionByName(unmatched_df)
        self.replace_months(merged_df.hint("rebalance", MONTH), months, batches)

    def compact(
        self,
        max_folders: int = 1,
        prune_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact each month partition that spans more than ``max_folders`` directories.

        While the limit allows, a directory larger than all smaller ones combined is skipped, so each row
        is rewritten a logarithmic number of times. ``prune_fn`` may drop unneeded rows from the compacted data.
        """
        folders_by_month = defaultdict(list)
        for folder in self.current().folders:
            folders_by_month[_parse_partition_month(folder)].append(folder)
        for folders in (
            folders
            for folders in folders_by_month.values()
            if len(folders) > max_folders
        ):
            sizes = {folder: (self.folder / folder).size() for folder in folders}
            to_compact = sorted(folders, key=sizes.get)
            snapshot = self.current()
            for _ in range(max_folders // 2):
                if 2 * sizes[to_compact[-1]] > sum(map(sizes.get, to_compact)):
                    to_compact.pop()
            df = replace(snapshot, folders=to_compact).read()
            self.exchange(
                snapshot,
                to_compact,
                self.draft((prune_fn(df) if prune_fn else df).hint("rebalance")),
            )

    def superseded_paths(self) -> list[str]:
        """List the directories and manifests that the current version doesn't need, for a retention job."""
        current_manifest = _version_file(self.current().version)
        manifests = [
            self._versions / name
            for name in self._versions.names(_VERSION_FILES)
            if name < current_manifest
        ]
        return [entry.path for entry in self._superseded_folders() + manifests]

    def clear_own_superseded(self) -> list[str]:
        """Delete superseded directories written by this run and return the paths of those from other runs."""
        for folder in self._superseded_folders():
            self._own.remove(folder)
        return [folder.path for folder in self._superseded_folders()]

    def _superseded_folders(self) -> list[Folder]:
        in_use, unused = set(self.current().folders), []
        for write_dir in self.folder.names("write=*"):
            partitions = [
                f"{write_dir}/{partition}"
                for partition in (self.folder / write_dir).names(f"{MONTH}=*")
            ]
            unused += (
                [write_dir]
                if in_use.isdisjoint([write_dir, *partitions])
                else sorted(set(partitions) - in_use)
            )
        return [self.folder / name for name in unused]

    def _last_version(self) -> int:
        """Return the highest version, probing from the cached one to avoid relisting in long-running streams."""
        version = self._seen_version
        if not (version and self._versions.has(_version_file(version))):
            version = int(
                (self._versions.last_name(_VERSION_FILES) or "0").removesuffix(".json")
            )
        else:
            while self._versions.has(_version_file(version + 1)):
                version += 1
        self._seen_version = version
        return version


class Warehouse:
    """A directory of versioned tables. ``seed_dfs`` provides initial table data from a legacy system."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed_dfs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._starting_rows = seed_dfs or {}
        self._own, self._tables = ManagedFolders(), {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(
            name, Table(self.folder, name, self._own, self._starting_rows.get(name))
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of all published or seeded tables."""
        return sorted(
            name
            for name in {*self.folder.names(), *self._starting_rows}
            if self.table(name).exists()
        )

    def publish(self, staged_snapshots: Mapping[str, Snapshot]) -> None:
        """Atomically commit staged snapshots for multiple tables. If interrupted, none becomes visible."""
        commit_marker = uuid4().hex
        for name, staged in staged_snapshots.items():
            self.table(name).publish(staged, awaits=commit_marker)
        (self.folder / _RELEASES).create_text(commit_marker, "")

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read the named table. See ``Table.read``."""
        return self.table(name).read(months)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table. See ``Table.replace``."""
        return self.table(name).replace(df)

    def store_view(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a materialized view and register it as a temporary view."""
        table = self.table(name)
        table.publish(table.draft(df))
        return self.register(name)

    def register(self, name: str) -> DataFrame:
        """Register the current version of a table as a temporary view with the same name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def model_path(self, name: str) -> str:
        """Return a new path for a trained model. Earlier models are kept, and paths sort chronologically."""
        return (
            self.folder / "models" / name / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        ).path
