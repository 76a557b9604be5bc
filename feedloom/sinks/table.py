"""A versioned Parquet sink with atomic commits.

Spark's native append and overwrite can fail midway, leaving a partially written response or no table at all.
Here, each change writes Parquet to a new directory, then commits one journal entry listing the table's current
paths. Data files are never modified or deleted, so an interrupted job loses no data and previously read
DataFrames remain valid. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators.frames import align_columns, create_empty_df
from feedloom.operators.joins import KeySet, join_on
from feedloom.schemas import DATE, struct
from feedloom.sinks.journal import Journal
from feedloom.workspace import glob_paths, qualify_path, get_size_bytes

MAX_WRITES = 8


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files recursively from ``paths``, or return an empty DataFrame if there are no paths."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class TableSnapshot:
    """A table version: its data paths, partitioning and last committed streaming batch ID."""

    number: int
    paths: Sequence[str] = ()
    by_day: str | None = None
    batch_id: int = -1


@dataclass(frozen=True)
class ParquetTable:
    """A versioned Parquet table at ``location``, created on the first write.

    With ``by_day``, a new table is partitioned by the date of that column. A table initialized from existing files
    is partitioned from its first ``replace`` onward, since that rewrites the files anyway.
    Frequently written tables should set the ``compacted_by`` key. A snapshot then references at most
    ``MAX_WRITES`` writes, because the smallest are compacted into files range-partitioned by that key.
    """

    spark: SparkSession
    location: str
    schema: StructType
    by_day: str | None = None
    compacted_by: str | None = None

    def is_versioned(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._journal.count() > 0

    def version(self) -> TableSnapshot:
        """Return the current snapshot. Before the first commit, this is version 0 with any unversioned files."""
        version_number, metadata = self._journal.last()
        if version_number:
            paths = [
                self._root + path[1:] if path.startswith("./") else path
                for path in metadata.pop("paths")
            ]
            return TableSnapshot(version_number, paths, **metadata)
        unversioned = [
            path
            for path in glob_paths(self.spark, f"{self.location}/[!_.]*")
            if not path.endswith("/data")
        ]
        return TableSnapshot(0, unversioned, None if unversioned else self.by_day)

    def is_empty(self) -> bool:
        """Return whether the table has no data paths, and so no existing rows to compare against."""
        return not self.version().paths

    def start_from(self, paths: Sequence[str]) -> ParquetTable:
        """Initialize the table as a shallow clone of existing Parquet data. The source files are never modified."""
        self._publish(
            TableSnapshot(0), [qualify_path(self.spark, path) for path in paths], None
        )
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._scan(self.version().paths)

    def read_days(self, start: date, end: date) -> DataFrame:
        """Read an inclusive date range of the ``by_day`` column, pruning partitions if the table is partitioned."""
        snapshot = self.version()
        if not snapshot.by_day:
            if not self.by_day:
                raise ValueError(f"{self.location} is not laid out by day.")
            return self._scan(snapshot.paths).filter(
                F.col(self.by_day).cast("date").between(start, end)
            )
        if not snapshot.paths:
            return self.read()
        reader = self.spark.read.schema(struct(self.schema, day=DATE)).option(
            "basePath", f"{self.location}/data"
        )
        return (
            reader.parquet(*snapshot.paths)
            .filter(F.col("day").between(start, end))
            .select(*self.schema.names)
        )

    def appended_since(self, snapshot: TableSnapshot) -> DataFrame:
        """Return rows appended since ``snapshot``. Only valid for append-only tables that are never compacted."""
        old_paths = set(snapshot.paths)
        return self._scan(
            [path for path in self.version().paths if path not in old_paths]
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch is already committed, so that replaying it would double-count it."""
        return batch_id <= self.version().batch_id

    def greatest(self, column: str) -> str | None:
        """Return a column's maximum as a string, avoiding Python's time zone conversion and datetime range limits."""
        return self.read().agg(F.max(column).cast("string")).first()[0]

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and return them as read back from storage."""
        snapshot = self._make_room()
        folder = self._write(align_columns(df, self.schema), snapshot)
        appended_df = self._scan([folder])
        if appended_df.select().head(1):
            self._publish(snapshot, [*snapshot.paths, folder], batch_id)
        return appended_df

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table. ``df`` must already be materialized.

        New rows are usually spread thinly over many partitions, so they are rebalanced to avoid small files.
        """
        if not df.select().head(1):
            return
        if not self.is_empty():
            df = join_on(df, KeySet(df, keys).known_in(self.read()), keys, "left_anti")
        self.append(align_columns(df, self.schema).hint("rebalance"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as read back from storage.

        Columns outside the table schema are kept in the files as an audit trail; ``read`` omits them.
        """
        snapshot = self.version()
        snapshot = replace(snapshot, by_day=snapshot.by_day or self.by_day)
        extra_schema = StructType(
            [field for field in df.schema if field.name not in self.schema.names]
        )
        write_schema = struct(self.schema, extra_schema)
        folder = self._write(align_columns(df, write_schema), snapshot)
        self._publish(snapshot, [folder], None)
        return scan_parquet(self.spark, [folder], write_schema)

    def merge(
        self, df: DataFrame, delete_keys: KeySet, batch_id: int | None = None
    ) -> None:
        """Upsert by deleting rows that match ``delete_keys`` and inserting ``df``, rewriting only affected files.

        New files are range-partitioned by the leading key so that later merges of nearby keys touch few files.
        """
        if delete_keys.is_empty:
            return
        snapshot = self._make_room()
        touched, untouched = self._split_paths(snapshot.paths, delete_keys)
        merged_df = align_columns(df, self.schema).unionByName(
            delete_keys.not_matching(self._scan(touched))
        )
        self._publish(
            snapshot,
            [*untouched, self._write(merged_df, snapshot, delete_keys.leading)],
            batch_id,
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or failed writes. Running jobs and clones may still read them."""
        referenced_names = {
            part for path in self.version().paths for part in path.split("/")
        }
        folders = glob_paths(self.spark, f"{self.location}/data/write=*")
        return [
            folder
            for folder in folders
            if folder.rpartition("/")[2] not in referenced_names
        ]

    @cached_property
    def _root(self) -> str:
        return qualify_path(self.spark, self.location)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/_versions")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return scan_parquet(self.spark, paths, self.schema)

    def _make_room(self) -> TableSnapshot:
        """Return the current snapshot, compacting first if enabled and another write would exceed ``MAX_WRITES``.

        To limit write amplification, a large write is skipped until the smaller ones add up to its size.
        """
        snapshot = self.version()
        writes: dict[str, list[str]] = {}
        for path in snapshot.paths:
            writes.setdefault(
                path.rpartition("/write=")[2].partition("/")[0], []
            ).append(path)
        if not self.compacted_by or len(writes) < MAX_WRITES:
            return snapshot

        by_size = sorted(
            (sum(get_size_bytes(self.spark, path) for path in paths), paths)
            for paths in writes.values()
        )
        small_paths = []
        large_paths = []
        n_small_bytes = 0
        for rank, (n_bytes, paths) in enumerate(by_size):
            if rank < 2 or n_bytes <= n_small_bytes:
                small_paths += paths
                n_small_bytes += n_bytes
            else:
                large_paths += paths
        self._publish(
            snapshot,
            [
                *large_paths,
                self._write(self._scan(small_paths), snapshot, self.compacted_by),
            ],
            None,
        )
        return self.version()

    def _split_paths(
        self, paths: Sequence[str], keys: KeySet
    ) -> tuple[list[str], list[str]]:
        """Split paths into files containing any of ``keys`` and the rest, kept as whole directories where possible.

        Only file paths are collected to the driver, a subset of the listing Spark already holds for any scan.
        """
        if not paths:
            return [], []
        matched_df = keys.matching(
            self._scan(paths).withColumn("_file", F.col("_metadata.file_path"))
        )
        matched_files = {
            urlsplit(file).path
            for (file,) in matched_df.select("_file").distinct().collect()
        }
        matched_names = {name for file in matched_files for name in file.split("/")}
        touched, untouched, candidates = [], [], []
        for path in paths:
            name = path.rpartition("/")[2]
            (
                untouched
                if name.startswith("write=") and name not in matched_names
                else candidates
            ).append(path)
        for file in self._scan(candidates).inputFiles():
            (touched if urlsplit(file).path in matched_files else untouched).append(
                unquote(file).replace(":///", ":/")
            )
        return touched, untouched

    def _write(
        self, df: DataFrame, base: TableSnapshot, range_key: str | None = None
    ) -> str:
        folder = f"{self._root}/data/write={uuid.uuid4()}"
        if base.by_day:
            # Rebalance so that small day partitions produce one file and skewed ones are split across tasks.
            partitioned_df = df.withColumn("day", F.col(base.by_day).cast("date")).hint(
                "rebalance", "day"
            )
            partitioned_df.write.partitionBy("day").parquet(folder)
        elif range_key:
            # Salt with the row hash so that a skewed key can span multiple files.
            range_partitioned_df = df.repartitionByRange(
                range_key, F.xxhash64(*self.schema.names)
            )
            range_partitioned_df.sortWithinPartitions(range_key).write.parquet(folder)
        else:
            df.write.parquet(folder)
        return folder

    def _publish(
        self, base: TableSnapshot, paths: Sequence[str], batch_id: int | None
    ) -> None:
        """Commit a snapshot. Paths under the table root are stored as relative so that the table can be moved."""
        manifest = [
            (
                "." + path.removeprefix(self._root)
                if path.startswith(f"{self._root}/")
                else path
            )
            for path in paths
        ]
        last_batch_id = base.batch_id if batch_id is None else batch_id
        self._journal.add(
            {"paths": manifest, "by_day": base.by_day, "batch_id": last_batch_id},
            after=base.number,
        )
