"""Reader and writer options for each file format, chosen for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Spreadsheet-compatible CSV: quotes are doubled, null is an empty field and "" is an empty string.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spreadsheets are limited to about a million rows and multiline CSV files are not splittable
# across tasks, so larger results roll over into additional files.
_CSV_ROWS_PER_FILE = 1_000_000


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer configured for the given file format."""
    writer = df.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    return writer


def build_reader(
    spark: SparkSession, file_format: str, schema: StructType | None
) -> DataFrameReader:
    """Return a reader for files written with ``build_writer``."""
    reader = spark.read.format(file_format)
    if file_format == "csv":
        # Unquoted empty fields are always read as null. A random nullValue that matches no real
        # data prevents quoted empty strings from being read as null too.
        reader = reader.options(
            **_CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
    return reader.schema(schema) if schema else reader


def read_files(
    spark: SparkSession, file_format: str, schema: StructType, paths: list[str]
) -> DataFrame:
    """Recursively read all files under the given paths, without partition discovery."""
    return build_reader(spark, file_format, schema).load(
        paths, recursiveFileLookup=True
    )


def read_csv_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by the header, which must match across files."""
    reader = build_reader(spark, "csv", None).option("enforceSchema", False)
    df = reader.load(path)
    return (
        reader.option("lineSep", "\r\n").load(path)
        if "\r" in "".join(df.columns)
        else df
    )
