"""Versioned result store with atomic commits.

A job writes its tables to new ``version=...`` directories and then commits a small manifest that
lists the current directories of every table. Readers use the latest manifest, so they never see
partial writes, and a rerun overwrites only its own tables and runs. Old versions are never
deleted, which preserves an audit trail of past payouts.

    <root>/statement/year=2019/period=DEC/version=00000002-5d41402a/part-*.parquet
    <root>/_manifests/00000002.json

A store supports one writer at a time; publishing fails if another job has committed first.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from duesbook.period import Period
from duesbook.rules import Run
from duesbook.sources import formats
from duesbook.sources.folders import Folder
from duesbook.sources.schemas import INT, TEXT, build_schema
from duesbook.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Version name suffix, repeated once per compaction generation.
_MERGED = "m"


class MissingResultError(LookupError):
    """Raised when a table or run does not exist in the store."""


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a store.

    Attributes:
        merge: for appendable tables, a function that merges appended parts into the final rows.
        bucket: SQL expression for a small integer partition key, used for partition pruning.
        labels: for tables stored per run, the partition columns that identify a run.
    """

    name: str
    schema: StructType
    file_format: str = "parquet"
    merge: Callable[[DataFrame], DataFrame] | None = None
    bucket: str | None = None
    labels: StructType = field(
        default_factory=lambda: build_schema(year=INT, period=TEXT)
    )

    @property
    def labelled_schema(self) -> StructType:
        """The table schema with the run label columns prepended."""
        return StructType(self.labels.fields + self.schema.fields)

    def location(self, run: Period | Run | None = None) -> str:
        """Return the path of the table, or of one run's partition, relative to the store root."""
        partition_dirs = (
            [f"{name}={run.labels[name]}" for name in self.labels.names] if run else []
        )
        return "/".join([self.name, *partition_dirs])

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return {bucket for [bucket] in df.selectExpr(self.bucket).distinct().collect()}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins to it."""
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_cols).limit(0)


class StoreView:
    """A view of a store's tables as of one manifest.

    Attributes:
        notes: small metadata values committed with the tables, such as their provenance.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        versions: dict[str, list[str]],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.versions = versions
        self.notes = notes

    def has(self, table: StoredTable, run: Period | Run | None = None) -> bool:
        """Return whether the table, or the given run, has been fully written."""
        return table.location(run) in self.versions

    def folders(self, table: StoredTable, run: Period | Run | None = None) -> list[str]:
        """Return the directories that contain the current data files, for use by other tools."""
        location = table.location(run)
        if location not in self.versions:
            raise MissingResultError(f"No finished {location} in {self.root}")
        return [
            f"{self.root}/{location}/version={version}"
            for version in self.versions[location]
        ]

    def read(self, table: StoredTable, run: Period | Run | None = None) -> DataFrame:
        """Read the current rows. An appendable table that has not been written reads as empty."""
        if table.merge and not self.has(table, run):
            return create_empty_df(self.spark, table.schema)
        return self._load(table, self.folders(table, run))

    def read_buckets(self, table: StoredTable, buckets: Collection[int]) -> DataFrame:
        """Read the unmerged rows of the given buckets without listing or opening other files."""
        bucket_glob = f"bucket={{{','.join(map(str, sorted(buckets)))}}}"
        parts = self.folders(table) if buckets and self.has(table) else []
        paths = [
            f"{part}/{bucket_glob}"
            for part in parts
            if Folder(self.spark, part).last_name(bucket_glob)
        ]
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return formats.read_files(self.spark, table.file_format, table.schema, paths)

    def read_runs(self, table: StoredTable, runs: Sequence[Period | Run]) -> DataFrame:
        """Read the current rows of multiple runs, with their labels as the leading columns."""
        schema = table.labelled_schema
        paths = [path for run in runs for path in self.folders(table, run)]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = formats.build_reader(self.spark, table.file_format, schema)
        return reader.load(paths, basePath=f"{self.root}/{table.name}").select(
            schema.names
        )

    def _load(self, table: StoredTable, paths: list[str]) -> DataFrame:
        df = formats.read_files(self.spark, table.file_format, table.schema, paths)
        return table.merge(df) if len(paths) > 1 else df


class StoreTransaction(StoreView):
    """A store transaction. It reads its own writes, which are invisible to others until commit."""

    # Number of same-generation parts that are compacted into one part of the next generation.
    # Older, larger parts are left untouched, which keeps write amplification logarithmic.
    MAX_PARTS = 16

    def __init__(self, base: StoreView, number: int):
        super().__init__(base.spark, base.root, dict(base.versions), dict(base.notes))
        self.number = number

    def _new_version(self, generation: int = 0) -> str:
        return f"{self.number:08d}-{uuid.uuid4().hex[:8]}{_MERGED * generation}"

    def write(
        self,
        table: StoredTable,
        df: DataFrame,
        run: Period | Run | None = None,
        generation: int = 0,
        dealt: bool = False,
    ) -> None:
        """Overwrite the table, or one of its runs. Row order is preserved for unbucketed tables.

        Set ``dealt`` to skip the rebalance when ``df`` is already partitioned by bucket.
        """
        self.versions[table.location(run)] = [self._new_version(generation)]
        (path,) = self.folders(table, run)
        df, partition_cols = df.to(table.schema), []
        if table.bucket:
            df = df.withColumn("bucket", expr(table.bucket))
            partition_cols = ["bucket"]
            if not dealt:
                df = df.hint("rebalance", "bucket")
        formats.build_writer(df, table.file_format).partitionBy(*partition_cols).save(
            path
        )

    def write_runs(
        self, table: StoredTable, df: DataFrame, runs: Sequence[Period | Run]
    ) -> None:
        """Overwrite multiple runs in one job. ``df`` must include the run label columns."""
        version = self._new_version()
        versioned_df = df.to(table.labelled_schema).withColumn("version", lit(version))
        writer = formats.build_writer(versioned_df, table.file_format).mode("append")
        writer.partitionBy(*table.labels.names, "version").save(
            f"{self.root}/{table.name}"
        )
        root = Folder(self.spark, self.root)
        for run in runs:
            location = table.location(run)
            self.versions[location] = [version]
            if not root.has(f"{location}/version={version}"):
                self.write(table, df.limit(0), run)

    def append(
        self,
        table: StoredTable,
        df: DataFrame,
        run: Period | Run | None = None,
        dealt: bool = False,
    ) -> DataFrame:
        """Append ``df`` (at most one row per key) as a new part and return the written rows."""
        location = table.location(run)
        while len(parts := self.versions.get(location, [])) >= self.MAX_PARTS:
            generation = parts[-1].count(_MERGED)
            if parts[-self.MAX_PARTS].count(_MERGED) != generation:
                break
            compacted_df = self._load(
                table, self.folders(table, run)[-self.MAX_PARTS :]
            )
            self.write(table, compacted_df, run, generation + 1)
            self.versions[location] = parts[: -self.MAX_PARTS] + self.versions[location]
        self.write(table, df, run, dealt=dealt)
        appended_df = self.read(table, run)
        self.versions[location] = parts + self.versions[location]
        return appended_df


class ResultStore(StoreView):
    """A store of committed results. ``root`` defaults to a new scratch directory.

    Attributes:
        last_batch: the ID of the last committed streaming micro-batch, or -1 if there is none.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = (root or new_scratch_path(spark)).rstrip("/")
        self._manifests = Folder(spark, f"{root}/_manifests")
        latest_file = self._manifests.last_name("*.json")
        manifest = (
            json.loads(self._manifests.read_text(latest_file)) if latest_file else {}
        )
        super().__init__(
            spark, root, manifest.get("versions", {}), manifest.get("notes", {})
        )
        self._number = manifest.get("number", 0)
        self.last_batch = manifest.get("last_batch", -1)

    @contextmanager
    def publish(self, batch_id: int | None = None) -> Iterator[StoreTransaction]:
        """Yield a transaction and commit its writes atomically if the block succeeds."""
        number = self._number + 1
        last_batch = self.last_batch if batch_id is None else batch_id
        txn = StoreTransaction(self, number)
        yield txn
        manifest = {
            "number": number,
            "last_batch": last_batch,
            "versions": txn.versions,
            "notes": txn.notes,
        }
        self._manifests.create_text(
            f"{number:08d}.json", json.dumps(manifest, indent=1)
        )
        changed = [
            name
            for name, parts in txn.versions.items()
            if parts != self.versions.get(name)
        ]
        logger.info("Published in %s: %s", self.root, ", ".join(changed))
        self._number, self.last_batch = number, last_batch
        self.versions, self.notes = txn.versions, txn.notes
