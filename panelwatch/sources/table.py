"""Versioned Parquet tables with atomic writes.

Each write goes to a new version directory and is committed only when Spark writes its success marker,
so a failed job leaves the previous version intact and previously read DataFrames stay valid. A version
holds a ``full`` snapshot, the ``changes`` from one merge, or a compaction of all changes since the last
snapshot (``folded``). Changes are merged into the snapshot on read.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelwatch.functions.sql import aliased_columns, quoted
from panelwatch.operators.joins import lookup_join, filter_by_tickers
from panelwatch.schemas import conform_to_schema, create_empty_df
from panelwatch.sources.files import SUCCESS_MARKER_OPTIONS, Files

# Compact once this many change sets accumulate, to keep reads cheap. Rewrite the whole table
# instead only when they reach this fraction of the snapshot's size.
MAX_CHANGE_SETS = 8
REWRITE_SHARE = 0.25

# A writer deletes its own versions once they have been superseded for this many writes.
GRACE_WRITES = 64

BUCKETS_SETTING = "spark.panelwatch.tickerBuckets"
DEFAULT_BUCKETS = 16

_VERSION = re.compile(r"[0-9]{10}-(?:full|changes|folded)")
_CLAIMS = "_claims"
_SCHEMA_ONLY = "schema"

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has claimed the next version of the table."""


class Table:
    """A versioned table at ``path``. A writer fails if a concurrent writer claims the next version.

    If ``schema`` is given, it is enforced on write, and a table that was never written reads as
    empty. ``key`` lists the merge key columns used by :meth:`merge`; it need not be unique.
    A ``bucketed`` table is partitioned by ticker hash so that :meth:`read_tickers` can prune buckets;
    each key must then always belong to the same ticker. None of these options is required for reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        bucketed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = tuple(key)
        self.bucketed = bucketed
        self._files = Files(spark)
        self._written_schemas: dict[str, StructType] = {}
        self._claimed = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_versions())

    def read(self) -> DataFrame:
        """Read the current table. The result is unaffected by the next ``GRACE_WRITES`` writes."""
        return self._read()

    def read_tickers(self, tickers: DataFrame) -> DataFrame:
        """Read the rows for the given tickers, using null-safe matching and bucket pruning."""
        bucket_column, bucket_expr = self._bucket()
        bucket_dirs = {
            f"{bucket_column}={bucket_id}"
            for (bucket_id,) in tickers.selectExpr(bucket_expr).distinct().collect()
        }
        return filter_by_tickers(self._read(bucket_dirs), tickers)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating its directory if needed."""
        self._write(self._conformed(rows), "full")

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` unless it already exists."""
        if not self.exists():
            self.replace(rows)

    def merge(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows whose key appears in ``rows`` or ``cleared``.

        Merges are idempotent, so a job can safely retry one that may already have committed.
        """
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be merged into")
        if not self.exists():
            self.replace(rows)
            return
        changes = self._conformed(rows).selectExpr("*", "false AS _cleared")
        if cleared is not None:
            tombstones = cleared.selectExpr(*map(quoted, self.key), "true AS _cleared")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes.withMetadata("_cleared", {"key": self.key}), "changes")
        self._tidy()

    def superseded_folders(self, grace_writes: int = 0) -> list[str]:
        """List the directories superseded at least ``grace_writes`` writes ago, for a retention policy to expire."""
        versions = self._versions()
        versions = versions[: max(len(versions) - grace_writes, 0)]
        active_versions = self._current_versions(versions)
        return [
            f"{self.path}/{name}"
            for name in versions
            if name < max(active_versions, default="") and name not in active_versions
        ]

    def _tidy(self) -> None:
        versions = self._current_versions()
        if len(versions) <= MAX_CHANGE_SETS:
            return
        snapshot_size, *change_sizes = (
            self._files.size(f"{self.path}/{name}") for name in versions
        )
        if sum(change_sizes) >= REWRITE_SHARE * snapshot_size:
            self.replace(self.read())
        else:
            self._write(
                _get_latest_changes(
                    [self._read_version(name) for name in versions[1:]]
                ),
                "folded",
            )
        self._expire_own_folders()

    def _expire_own_folders(self) -> None:
        """Delete this writer's expired versions to limit growth in long runs. Never delete other runs' versions."""
        superseded = set(self.superseded_folders(GRACE_WRITES))
        for name in [
            name
            for name in self._written_schemas
            if f"{self.path}/{name}" in superseded
        ]:
            self._files.remove_own(f"{self.path}/{name}")
            self._files.remove_own(self._claim_path(int(name[:10])))
            del self._written_schemas[name]

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows if self.schema is None else conform_to_schema(rows, self.schema)

    def _versions(self) -> list[str]:
        return [
            name for name in self._files.names(self.path) if _VERSION.fullmatch(name)
        ]

    def _current_versions(self, versions: list[str] | None = None) -> list[str]:
        """List the latest committed snapshot and later committed change sets not superseded by compaction."""
        active_versions = []
        allowed_kinds = ("full", "changes", "folded")
        for name in reversed(self._versions() if versions is None else versions):
            if name.endswith(allowed_kinds) and self._files.is_complete(
                f"{self.path}/{name}"
            ):
                active_versions.insert(0, name)
                if name.endswith("full"):
                    return active_versions
                if name.endswith("folded"):
                    allowed_kinds = ("full",)
        return []

    def _read(self, buckets: set[str] | None = None) -> DataFrame:
        versions = self._current_versions()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"no complete table in {self.path}")
            return create_empty_df(self.spark, self.schema)
        snapshot, *change_sets = (
            self._read_version(name, buckets) for name in versions
        )
        if not change_sets:
            return snapshot
        key = _get_key_columns(change_sets[0])
        changed_keys = (
            _union_change_sets(change_sets).select(*map(quoted, key)).distinct()
        )
        upserts = (
            _get_latest_changes(change_sets).where("NOT _cleared").drop("_cleared")
        )
        return lookup_join(snapshot, changed_keys, key, "left_anti").unionByName(
            upserts
        )

    def _read_version(self, name: str, buckets: set[str] | None = None) -> DataFrame:
        version_dir = f"{self.path}/{name}"
        schema = self._written_schemas.get(
            name, self.schema if name.endswith("full") else None
        )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        paths = [version_dir]
        if buckets is not None and _SCHEMA_ONLY in (
            entries := self._files.names(version_dir)
        ):
            # Partitions written with a different bucket count cannot be pruned.
            excluded_prefixes = ("_", f"{self._bucket()[0]}=")
            paths = [
                f"{version_dir}/{entry}"
                for entry in entries
                if entry in buckets or not entry.startswith(excluded_prefixes)
            ]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _bucket(self) -> tuple[str, str]:
        """Return the partition column name, which encodes the bucket count, and the bucket SQL expression."""
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return f"bucket_of_{num_buckets}", f"pmod(xxhash64(ticker), {num_buckets})"

    def _claim_path(self, version_number: int) -> str:
        return f"{self.path}/{_CLAIMS}/{version_number:010d}"

    def _claim_number(self) -> int:
        """Create a marker claiming the version after this writer's last, or after any writer's on the first write."""
        existing_names = (
            ()
            if self._claimed
            else (*self._files.names(f"{self.path}/{_CLAIMS}"), *self._versions())
        )
        version_number = (
            max((int(name[:10]) for name in existing_names), default=self._claimed) + 1
        )
        if not self._files.touch(self._claim_path(version_number)):
            raise ConcurrentWriteError(f"another job is writing {self.path}")
        self._claimed = version_number
        return version_number

    def _write(self, rows: DataFrame, kind: str) -> None:
        name = f"{self._claim_number():010d}-{kind}"
        version_dir = f"{self.path}/{name}"
        writer = rows.write
        self._files.make_folder(version_dir)
        if self.bucketed and kind != "changes":
            bucket_column, bucket_expr = self._bucket()
            # Write the schema separately: an empty partitioned write leaves no files to infer it from.
            rows.limit(0).write.parquet(f"{version_dir}/{_SCHEMA_ONLY}")
            writer = (
                rows.selectExpr("*", f"{bucket_expr} AS {bucket_column}")
                .hint("rebalance", bucket_column)
                .write.partitionBy(bucket_column)
            )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(version_dir, mode="append")
        self._written_schemas[name] = rows.schema
        if self._files.exists(self._claim_path(self._claimed + 1)):
            raise ConcurrentWriteError(
                f"another job began writing {self.path} and may not have seen {name}"
            )
        log.info("wrote %s", version_dir)


def _get_key_columns(changes: DataFrame) -> list[str]:
    return changes.schema["_cleared"].metadata["key"]


def _union_change_sets(change_sets: list[DataFrame]) -> DataFrame:
    versioned_changes = (
        rows.selectExpr("*", f"{version} AS _version")
        for version, rows in enumerate(change_sets)
    )
    return reduce(DataFrame.unionByName, versioned_changes)


def _get_latest_changes(change_sets: list[DataFrame]) -> DataFrame:
    """Return each key's rows from the latest change set that contains it."""
    if len(change_sets) == 1:
        return change_sets[0]
    key = _get_key_columns(change_sets[0])
    changes = _union_change_sets(change_sets)
    latest_versions = changes.groupBy(*map(quoted, key)).agg(
        *aliased_columns(_version="max(_version)")
    )
    return lookup_join(changes, latest_versions, [*key, "_version"], "left_semi").drop(
        "_version"
    )
