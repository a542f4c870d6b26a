"""Write pages to WARC archives and read them back, recovering from any corruption.

All I/O goes through Spark's built-in readers and writers, so it works on any storage the session
can access, and task retries do not produce duplicate output.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from duesbook.llm.warc_records import (
    PAGE_HEADER,
    gzip_member,
    build_page_record,
    recover_records,
)
from duesbook.operators.skew import HotKeys, skew_join
from duesbook.sources.folders import Folder
from duesbook.sources.scratch import materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 5000,
    captured_at: datetime | None = None,
) -> None:
    """Write one gzipped record per row (``page_id``, ``url``, ``html``) to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    record and the rest as revisit records. Rows sharing that id are also responses, as are rows
    with null ids if the group has no other id. A null URL is written as ``about:blank``, and
    characters not allowed in a header are percent-encoded. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(nvl(html, '')) AS payload",
    ).selectExpr("*", "length(payload) AS size", "unhex(sha1(payload)) AS sha1")
    hashed_pages = hashed_pages.withColumn(
        "key", when(col("size") >= min_revisit_bytes, col("sha1"))
    )
    duplicates = materialize(
        hashed_pages.groupBy("key")
        .agg(expr("min(page_id) AS first_id"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    hot_keys = HotKeys(duplicates, ["key"], weight="copies")
    record_fields = (
        skew_join(
            hashed_pages,
            duplicates,
            ["key"],
            spread_by=["page_id", "url"],
            hot=hot_keys,
        )
        .selectExpr("*", "if(first_id <=> page_id, NULL, first_id) AS original_id")
        .withColumn("payload", expr("if(original_id IS NULL, payload, NULL)"))
        .select("page_id", "url", "payload", "size", "sha1", "original_id")
    )

    def serialize_records(batches):
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            lines = [
                _strip_trailing_zero(build_page_record(*row, warc_date)) for row in rows
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = record_fields.mapInArrow(serialize_records, "line binary").selectExpr(
        "string(line)"
    )
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": records_per_file,
    }
    lines.write.options(**options).text(output_dir)
    Folder(pages.sparkSession, output_dir).change_suffix(".txt", ".warc.gz")


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's final zero byte, which Spark's text writer restores as the separator.

    The final byte is the most significant byte of the uncompressed size. If it is nonzero, an
    empty gzip member is appended first.
    """
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def scan_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 1 << 30
) -> DataFrame:
    """Return one row per valid record or corrupt byte range in the archives under a path.

    Records are validated by gzip checksum, headers, length and digests. After a failure the reader
    skips to the next gzip member or version line that passes validation, and quarantines the bytes
    in between. Split the result with ``records`` and ``get_corrupt_ranges``; materialize the scan
    first if both are needed. An empty archive produces no rows.

    Each task loads one archive at a time, which Spark limits to 2 GB. A gzip member that
    decompresses to more than ``max_member_bytes`` is quarantined.
    """

    def parse_archives(batches):
        entries, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for entry in recover_records(content.as_py(), max_member_bytes):
                    entries.append((archive_path, *entry))
                    buffered_bytes += entry.length + len(entry.payload)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)
                        entries, buffered_bytes = [], 0
        if entries:
            yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_archives, from_arrow_schema(_ENTRY_SCHEMA))


def records(scan: DataFrame) -> DataFrame:
    """Return a scan's valid records, with lowercase header names and base32 SHA-1 digests."""
    return scan.where("fault IS NULL").selectExpr(
        "archive",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS original_record_id",
        f"try_cast(headers['{PAGE_HEADER}'] AS long) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers",
        "payload",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
    )


def get_corrupt_ranges(scan: DataFrame) -> DataFrame:
    """Return the location, first failed check and raw bytes of each corrupt range in a scan."""
    return scan.where("fault IS NOT NULL").selectExpr(
        "archive", "offset", "length", "fault", "payload AS content"
    )


def resolve_revisits(warc_records: DataFrame) -> DataFrame:
    """Return record metadata, resolving each revisit to the size and page id of its original.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. If a revisit's original is missing, its size and ``refers_to`` are null.
    """
    output_columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    metadata = materialize(
        warc_records.select(*output_columns, "record_id", "original_record_id")
    )
    revisits, non_revisits = (
        metadata.where(f"record_type {op} 'revisit'") for op in ("=", "<>")
    )
    originals = non_revisits.groupBy(col("record_id").alias("original_record_id")).agg(
        expr("min(page_id) AS refers_to"), expr("max(payload_bytes) AS payload_bytes")
    )
    resolved = skew_join(
        revisits.drop("payload_bytes"),
        originals,
        ["original_record_id"],
        spread_by=["record_id"],
    )
    return non_revisits.select(*output_columns).unionByName(
        resolved.select(*output_columns, "refers_to"), allowMissingColumns=True
    )
