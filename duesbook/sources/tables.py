"""Readers for the source tables at ``<data_dir>/<table>.parquet`` (a file or a directory).

Pass ``Sources`` as ``data_dir`` to read tables from other paths, a catalog or CSV dumps.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from duesbook.sources import formats
from duesbook.sources.schemas import SOURCE_SCHEMAS
from duesbook.sources.scratch import materialize, get_scratch_root

SNAPSHOT_TABLES = ("partners", "membership_lines", "products")
SOURCE_KINDS = ("table", "parquet", "orc", "csv")


class SourceError(ValueError):
    """Raised when a source table is misconfigured, unreadable or fails schema validation."""


class Sources(str):
    """A ``data_dir`` with per-table ``<kind>:<place>`` overrides, accepted by any job.

        Sources("/data/erp", partners="table:erp.people", products="csv:/dumps/products.csv")

    Use ``table`` with a table name in the session's catalog, or a file format with a path.
    """

    def __new__(cls, data_dir: str = "", **overrides: str):
        sources = super().__new__(cls, data_dir)
        sources.named = {
            table: tuple(source.split(":", 1)) for table, source in overrides.items()
        }
        for table, (kind, *location) in sources.named.items():
            if table not in SOURCE_SCHEMAS:
                raise SourceError(f"Unknown table {table!r}")
            if kind not in SOURCE_KINDS or not location:
                raise SourceError(
                    f"Table {table}: expected <kind>:<place>, of {SOURCE_KINDS}"
                )
        return sources


@dataclass(frozen=True)
class Snapshot:
    """The three input tables of a remittance run. They may come from any Spark source."""

    partners: DataFrame
    lines: DataFrame
    products: DataFrame


def _resolve_source(data_dir: str, table: str) -> tuple[str, str]:
    overrides = data_dir.named if isinstance(data_dir, Sources) else {}
    return overrides.get(table, ("parquet", f"{data_dir}/{table}.parquet"))


def _read_validated(
    spark: SparkSession, table: str, kind: str, location: str
) -> DataFrame:
    """Read a table, raising on missing columns or type mismatches. Extra columns are dropped.

    Uses the stored schema, since an explicit one would silently fill missing columns with nulls.
    """
    try:
        if kind == "csv":
            df = formats.read_csv_dump(spark, location)
        else:
            df = (
                spark.table(location)
                if kind == "table"
                else spark.read.format(kind).load(location)
            )
    except AnalysisException as error:
        raise SourceError(f"Table {table} cannot be read from {location}") from error
    actual_types, errors = dict(df.dtypes), []
    for field in SOURCE_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif kind != "csv" and actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"Table {table}: {'; '.join(errors)}")
    return df.select(SOURCE_SCHEMAS[table].names)


def _cast_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to their declared types, failing on any value that cannot be cast."""
    columns = []
    for field in SOURCE_SCHEMAS[table]:
        raw = col(field.name)
        expected_type = field.dataType.simpleString()
        value = raw.try_cast(field.dataType)
        message = concat(
            lit(f"Table {table}: column {field.name} is no {expected_type}: "), raw
        )
        checked = when(
            raw.isNotNull() & value.isNull(), raise_error(message)
        ).otherwise(value)
        columns.append(checked.alias(field.name))
    return raw_df.select(columns)


def read_table(
    spark: SparkSession, data_dir: str, table: str, check: bool = False
) -> DataFrame:
    """Read a table with its declared schema, validating the stored schema if ``check`` is set.

    Catalog tables and CSV dumps are always validated. A dump is parsed once, into a scratch table.
    """
    # Require the scratch directory up front, so a job does not start failing as its tables grow.
    get_scratch_root(spark)
    kind, location = _resolve_source(data_dir, table)
    if kind == "csv":
        return materialize(
            _cast_to_schema(_read_validated(spark, table, kind, location), table)
        )
    if check or kind == "table":
        return _read_validated(spark, table, kind, location)
    return spark.read.format(kind).schema(SOURCE_SCHEMAS[table]).load(location)


def read_snapshot(spark: SparkSession, data_dir: str, check: bool = False) -> Snapshot:
    """Read partners, membership lines and products."""
    return Snapshot(
        *(read_table(spark, data_dir, table, check) for table in SNAPSHOT_TABLES)
    )


def compute_source_fingerprint(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Hash the paths, sizes and modification times of the tables' files to detect changes.

    Returns a new random value on every call if a catalog table is not backed by files.
    """
    paths = []
    for table in tables:
        kind, location = _resolve_source(data_dir, table)
        table_paths = (
            spark.table(location).inputFiles() if kind == "table" else [location]
        )
        if not table_paths:
            return uuid.uuid4().hex
        paths += table_paths
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    get_scratch_root(spark)
    kind, location = _resolve_source(data_dir, table)
    if kind in ("table", "csv"):
        raise SourceError(
            f"Table {table}: a stream needs a folder of Parquet or ORC files"
        )
    # By default Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A file stream rejects a path to a single file, but accepts a glob that matches one.
    parent, slash, name = location.rstrip("/").rpartition("/")
    return (
        reader.format(kind)
        .schema(SOURCE_SCHEMAS[table])
        .load(f"{parent}{slash}{{{name}}}")
    )
