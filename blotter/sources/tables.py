"""Parquet sinks with atomic, idempotent writes.

Each write commits a new, named subfolder with a single rename. If the subfolder already exists,
the write is a retry and is skipped. A retried batch also reads the table as it was before that
batch. Together these give exactly-once results from Structured Streaming's at-least-once batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.joins import broadcast_if_small, latest_per_key
from blotter.storage import Location, cached, empty_dataframe

# Change sets are compacted into one once this many accumulate. The full table is rewritten only when
# they reach this fraction of its size, which keeps the cost of an upsert proportional to its input.
MAX_CHANGE_SETS = 16
COMPACTION_RATIO = 0.25

# Retain superseded versions for this many compactions or full rewrites, for retries and in-flight readers.
KEPT_REWRITES = 3

# Single-column lookups of up to this many keys use an IN filter, which enables row group skipping.
FEW_KEYS = 200

# Larger lookups on a string key use about KEY_RANGES range filters, if the table is large enough to benefit from
# data skipping. Keys are grouped into ranges by a common prefix of at most MAX_PREFIX_LENGTH characters.
KEY_RANGES = 64
SKIPPING_BYTES = 64 * 1024 * 1024
MAX_PREFIX_LENGTH = 16

FULL = "full"
FOLDED = "folded"
CHANGES = "changes"

METADATA_FILE = "_table.json"

# By default, a file stream ignores files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def _select_schema_columns(rows: DataFrame, schema: str) -> DataFrame:
    return rows.selectExpr(*StructType.fromDDL(schema).names)


class AppendLog:
    """An append-only log of rows, written in named segments."""

    def __init__(self, location: Location, schema: str):
        self.spark = location.spark
        self.location = location
        self.schema = schema

    def append(
        self, rows: DataFrame, segment: str, folder_by: str | None = None
    ) -> bool:
        """Append a segment, optionally partitioned by ``folder_by``. Return False if it already exists."""
        target = self.location / segment
        if target.exists():
            return False
        rows = _select_schema_columns(rows, self.schema)
        if folder_by:
            target.write_rows(
                rows.withColumn(f"of_{folder_by}", F.col(folder_by)),
                folder_by=f"of_{folder_by}",
            )
        else:
            target.write_rows(rows)
        return True

    def read(self, segment: str | None = None) -> DataFrame:
        """Read the given segment, or all segments by default."""
        location = self.location / segment if segment else self.location
        if not location.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            location.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream the log from the start. Each micro-batch reads all new segments, so a segment is never split."""
        return stream_parquet(self.location, self.schema)


def stream_parquet(location: Location, schema: str) -> DataFrame:
    """Stream each Parquet file at or under ``location`` once, regardless of its age."""
    if location.existing().is_file():
        # The file source only accepts a single file when it is given as a glob.
        location = location.sibling(f"{{{location.name}}}")
    reader = location.spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return reader.parquet(location.path, recursiveFileLookup=True)


class Version(NamedTuple):
    """A table commit: a full snapshot, the compacted changes since the last snapshot, or a single change set."""

    number: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.kind}"

    @classmethod
    def named(cls, name: str) -> Version:
        number, _, kind = name.partition("-")
        return cls(int(number), kind)


class VersionedTable:
    """A merge-on-read table stored as numbered versions, exposing the latest row for each key.

    ``owner`` identifies the single job that assigns version numbers; other writers are rejected. To delete
    a key, write a tombstone: a row that does not satisfy the SQL predicate ``alive``.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str] = (),
        owner: str = "batch",
        alive: str = "true",
    ):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self.owner = owner
        self.alive = alive
        self._claimed = False
        self._written: list[Version] = []

    @classmethod
    def open(cls, location: Location) -> VersionedTable:
        """Open an existing table using its stored schema and keys."""
        return cls(location, **(location / METADATA_FILE).existing().read_json())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were just before version ``before``."""
        versions = self._current_versions(before)
        if len(versions) <= 1:
            return self._newest(versions).filter(self.alive)
        return self._overlaid(
            self._newest(versions[:1]), self._newest(versions[1:])
        ).filter(self.alive)

    def lookup(self, lookup_rows: DataFrame, before: int) -> DataFrame:
        """Return the stored rows matching the keys in ``lookup_rows``, which should be cached and unique by key.

        Small key sets are pushed down or broadcast, so a small batch never shuffles a large table. Tables with a
        single key column are written sorted by it, so the scan can skip row groups outside the requested keys.
        """
        versions = self._current_versions(before)
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        keys = lookup_rows.select(self.keys)
        if len(self.keys) == 1 and len(key_rows := keys.take(FEW_KEYS + 1)) <= FEW_KEYS:
            return (
                self._newest(versions)
                .filter(F.col(*self.keys).isin([key for (key,) in key_rows]))
                .filter(self.alive)
            )
        matched_rows = self._newest(versions, broadcast_if_small(keys)).filter(
            self.alive
        )
        if [dtype for _, dtype in keys.dtypes] == ["string"] and self._size(
            versions
        ) > SKIPPING_BYTES:
            return matched_rows.filter(_key_range_filter(keys))
        return matched_rows

    def next_version(self) -> int:
        return max((version.number + 1 for version in self._versions()), default=0)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. ``version`` defaults to the next version number."""
        self._write(
            rows, Version(self.next_version() if version is None else version, FULL)
        )

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert new rows and overwrite existing rows with matching keys."""
        active_versions = self._current_versions(version)
        changes = _select_schema_columns(changes, self.schema)
        if not active_versions:
            self.replace(changes, version)
        elif len(active_versions) <= MAX_CHANGE_SETS:
            self._write(changes, Version(version, CHANGES))
        elif self._size(active_versions[1:]) < COMPACTION_RATIO * self._size(
            active_versions[:1]
        ):
            self._write(
                self._overlaid(self._newest(active_versions[1:]), changes),
                Version(version, FOLDED),
            )
        else:
            self.replace(
                self._overlaid(self.read(before=version), changes).filter(self.alive),
                version,
            )

    def merge(
        self, changes: DataFrame, agg_exprs: Sequence[Column], version: int
    ) -> None:
        """Combine ``changes`` (one row per key) with the stored rows using ``agg_exprs``, and upsert the result."""
        if not self._current_versions(version):
            self.replace(changes, version)
            return
        with cached(_select_schema_columns(changes, self.schema)) as updates:
            self.upsert(
                updates.union(self.lookup(updates, version))
                .groupBy(self.keys)
                .agg(*agg_exprs),
                version,
            )

    def _versions(self) -> list[Version]:
        is_table = self._claimed or (self.location / METADATA_FILE).exists()
        return (
            [Version.named(name) for name in self.location.names()] if is_table else []
        )

    def _current_versions(self, before: int | None) -> list[Version]:
        """Return the latest full snapshot and the change sets to apply on top of it."""
        versions = [
            version
            for version in self._versions()
            if before is None or version.number < before
        ]
        active_versions: list[Version] = []
        for version in versions:
            active_versions = [
                *{FULL: [], FOLDED: active_versions[:1], CHANGES: active_versions}[
                    version.kind
                ],
                version,
            ]
        return active_versions

    def _size(self, versions: list[Version]) -> int:
        return sum((self.location / version.name).size() for version in versions)

    def _newest(
        self, versions: list[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key across ``versions``, optionally restricted to ``keys``."""
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        paths = [(self.location / version.name).path for version in versions]
        rows = self.spark.read.schema(f"{self.schema}, _version bigint").parquet(*paths)
        if keys is not None:
            rows = rows.join(keys, self.keys, "left_semi")
        if len(versions) > 1:
            rows = latest_per_key(rows, self.keys, "_version")
        return _select_schema_columns(rows, self.schema)

    def _overlaid(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_rows = rows.join(changes, self.keys, "left_anti")
        return changes.unionByName(unchanged_rows)

    def _write(self, rows: DataFrame, version: Version) -> None:
        self._claim()
        target = self.location / version.name
        if target.exists():
            return
        rows = _select_schema_columns(rows, self.schema).withColumn(
            "_version", F.expr(f"{version.number}L")
        )
        target.write_rows(
            rows.sortWithinPartitions(self.keys) if len(self.keys) == 1 else rows
        )
        self._written.append(version)
        self._discard_superseded()

    def _claim(self) -> None:
        if self._claimed:
            return
        metadata = {
            "schema": self.schema,
            "keys": self.keys,
            "owner": self.owner,
            "alive": self.alive,
        }
        metadata_file = self.location / METADATA_FILE
        if not metadata_file.exists() and not self.location.names():
            metadata_file.write_json(metadata)
        elif not metadata_file.exists() or metadata_file.read_json() != metadata:
            raise ValueError(
                f"{self.location.path} holds other files or the table of another job; write elsewhere"
            )
        self._claimed = True

    def _discard_superseded(self) -> None:
        """Delete expired versions, but only those written by this instance."""
        rewrites = [
            version.number for version in self._written if version.kind != CHANGES
        ]
        if len(rewrites) > KEPT_REWRITES:
            retained = self._current_versions(before=rewrites[-KEPT_REWRITES] + 1)
            for version in [
                v
                for v in self._written
                if v.number < retained[-1].number and v not in retained
            ]:
                (self.location / version.name).discard()
                self._written.remove(version)


def _key_range_filter(keys: DataFrame) -> Column:
    """Build a range predicate covering all values of a single string column, for Parquet min/max data skipping."""
    key = F.col(*keys.columns)
    prefixes = [F.left(key, F.lit(length)) for length in range(MAX_PREFIX_LENGTH + 1)]
    distinct_counts = keys.agg(*map(F.approx_count_distinct, prefixes)).first()
    prefix_length = max(
        length for length, count in enumerate(distinct_counts) if count <= KEY_RANGES
    )
    ranges = (
        keys.groupBy(prefixes[prefix_length])
        .agg(F.min(key), F.max(key))
        .take(2 * KEY_RANGES + 1)
    )
    if (
        len(ranges) > 2 * KEY_RANGES
    ):  # Cardinality was badly underestimated, so the ranges may be incomplete.
        return F.lit(True)
    return reduce(
        or_, (key.between(min_key, max_key) for _, min_key, max_key in ranges)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` and return the stored rows."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    table = VersionedTable(Location(rows.sparkSession, path), schema)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a table written by any job in this library."""
    return VersionedTable.open(Location(spark, path)).read()
