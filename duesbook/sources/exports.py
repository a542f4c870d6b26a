"""Export results to plain partitioned directories that any tool can read without a manifest.

    <root>/export/ledger/year=2019/period=DEC/part-*.parquet

New files are written to ``_staging`` and moved into place once all writes complete. Replaced
partitions are archived in ``_earlier`` so that previous exports remain available for auditing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from duesbook.period import Period
from duesbook.sources import formats
from duesbook.sources.folders import Folder
from duesbook.sources.scratch import new_scratch_path
from duesbook.sources.store import StoredTable


class ExportFolder:
    """A directory of exported tables. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._written: list[str] = []

    def folder(self, table: StoredTable, period: Period) -> str:
        """Return the partition directory for one period of a table."""
        return f"{self.root}/{table.location(period)}"

    def read(self, table: StoredTable, period: Period) -> DataFrame:
        """Read one period using the table's declared schema."""
        paths = [self.folder(table, period)]
        return formats.read_files(self.spark, table.file_format, table.schema, paths)

    def read_runs(self, table: StoredTable, periods: Sequence[Period]) -> DataFrame:
        """Read multiple periods, with ``year`` and ``period`` as the leading columns."""
        schema = table.labelled_schema
        paths = [self.folder(table, period) for period in periods]
        reader = formats.build_reader(self.spark, table.file_format, schema)
        return reader.load(paths, basePath=f"{self.root}/{table.name}").select(
            schema.names
        )

    def write(
        self,
        table: StoredTable,
        df: DataFrame,
        period: Period,
        filed_by: Sequence[str] = (),
    ) -> None:
        """Write a new period, preserving row order and partitioning by the ``filed_by`` columns."""
        writer = formats.build_writer(
            df.select(*table.schema.names, *filed_by), table.file_format
        )
        writer.partitionBy(*filed_by).save(self.folder(table, period))
        self._written.append(table.location(period))

    def write_runs(
        self, table: StoredTable, df: DataFrame, periods: Sequence[Period]
    ) -> None:
        """Write a new table in one job. ``df`` must have ``year`` and ``period`` columns."""
        writer = formats.build_writer(df.to(table.labelled_schema), table.file_format)
        writer.partitionBy(*table.labels.names).save(f"{self.root}/{table.name}")
        for period in periods:
            if Folder(self.spark, self.root).has(table.location(period)):
                self._written.append(table.location(period))
            else:
                self.write(table, df.limit(0), period)

    @contextmanager
    def publish(self) -> Iterator[ExportFolder]:
        """Yield a staging export whose partitions replace the current ones on success."""
        export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging = ExportFolder(self.spark, f"{self.root}/_staging/{export_id}")
        yield staging
        root = Folder(self.spark, self.root)
        for location in staging._written:
            if root.has(location):
                root.move(location, f"_earlier/{export_id}/{location}")
            root.move(f"_staging/{export_id}/{location}", location)
