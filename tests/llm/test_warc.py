"""WARC archives round-trip correctly, and corruption affects only the damaged records.

All records are synthetic, and any corruption is deliberate.
"""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest

from duesbook.llm import jobs, warc
from duesbook.llm.warc_records import gzip_member, build_page_record, recover_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_by_key, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    generate_text(20, 1).encode(),
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08 false starts",
    b"",
    b"last",
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(page_id, payload, zipped=True, original_id=None):
    sha1 = hashlib.sha1(payload).digest()
    date = "2020-02-01T00:00:00Z"
    body = payload if original_id is None else None
    member = build_page_record(
        page_id, None, body, len(payload), sha1, original_id, date
    )
    return member if zipped else gzip.decompress(member)


def read(archive, max_member_bytes=1 << 20):
    """Return an archive's valid payloads and corrupt entries, asserting every byte is covered."""
    entries = list(recover_records(archive, max_member_bytes))
    byte_ranges = sorted({(entry.offset, entry.length) for entry in entries})
    assert (
        b"".join(archive[start : start + length] for start, length in byte_ranges)
        == archive
    )
    return [e.payload for e in entries if not e.fault], [e for e in entries if e.fault]


@pytest.mark.parametrize("zipped", [True, False])
def test_quarantines_truncated_record_and_recovers_later_records(zipped):
    first, second, *rest = (
        make_warc_record(i, payload, zipped) for i, payload in enumerate(PAYLOADS)
    )
    for length in range(1, len(second)):
        payloads, [corrupt_entry] = read(first + second[:length] + b"".join(rest))
        assert payloads == [PAYLOADS[0], *PAYLOADS[2:]]
        assert (corrupt_entry.offset, corrupt_entry.payload) == (
            len(first),
            second[:length],
        )


@pytest.mark.parametrize("zipped", [True, False])
def test_bit_flip_never_yields_wrong_payload_or_affects_other_records(zipped):
    records = [
        make_warc_record(i, payload, zipped) for i, payload in enumerate(PAYLOADS)
    ]
    for offset in range(len(records[0]), len(records[0]) + len(records[1])):
        archive = bytearray(b"".join(records))
        archive[offset] ^= 0x04
        payloads, corrupt_entries = read(bytes(archive))
        assert payloads == (
            PAYLOADS[:1] + PAYLOADS[2:] if corrupt_entries else PAYLOADS
        )


def test_recovers_plain_and_gzipped_records_surrounded_by_noise():
    noise = random.Random(9).randbytes(5000) + b"\x1f\x8b\x08WARC/1.0\r\n" * 50
    member = gzip_member(
        make_warc_record(2, b"two", False)
        + noise
        + make_warc_record(3, b"three", False)
    )
    payloads, corrupt_entries = read(
        noise + make_warc_record(1, b"one", False) + noise + member + noise
    )
    assert payloads == [b"one", b"two", b"three"]
    assert [entry.payload for entry in corrupt_entries] == [noise] * 4


def test_quarantines_gzip_member_over_decompressed_size_limit():
    payloads, [corrupt_entry] = read(
        make_warc_record(1, bytes(100_000)) + make_warc_record(2, b"small"),
        max_member_bytes=9999,
    )
    assert (payloads, corrupt_entry.fault) == ([b"small"], "gzip member is too large")


def test_scan_reports_corrupt_ranges_and_keeps_orphaned_revisit(spark, tmp_path):
    valid = make_warc_record(1, b"kept")
    truncated = make_warc_record(2, b"lost")[:-9]
    (tmp_path / "a.warc.gz").write_bytes(
        valid + truncated + make_warc_record(3, b"lost", original_id=2)
    )
    (tmp_path / "b.warc").write_bytes(
        make_warc_record(4, b"kept", False, original_id=1)
    )
    (tmp_path / "c.warc").touch()
    scan_df = warc.scan_archives(spark, str(tmp_path))
    [corrupt_range] = warc.get_corrupt_ranges(scan_df).collect()
    assert corrupt_range.archive.endswith("a.warc.gz")
    assert (corrupt_range.offset, corrupt_range.length, corrupt_range.content) == (
        len(valid),
        len(truncated),
        truncated,
    )
    resolved_df = warc.resolve_revisits(warc.records(scan_df))
    actual = collect_by_key(resolved_df, "page_id", "payload_bytes", "refers_to")
    assert actual == {1: (4, None), 3: (None, None), 4: (4, 1)}


def test_round_trips_edge_case_large_and_duplicate_pages(
    spark_without_broadcasts, tmp_path
):
    session = spark_without_broadcasts
    archive_dir = tmp_path / "archives"
    rows = [
        (i, None, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "x" * 17_000_000])
    ]
    rows += [
        (100 + i, "http://example.org/é \r\nWARC-Type: fake", "copy") for i in range(30)
    ]
    rows += [rows[-30], (None, "", "copy"), (None, "", "only copy")]
    pages_df = with_conflicting_columns(
        create_df(session, rows, PAGES_SCHEMA), "payload", "size", "sha1"
    )
    warc.write_archives(pages_df, str(archive_dir), records_per_file=10)

    expected = []
    for page_id, _, html in rows:
        matching_ids = [
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        ]
        original_id = min(matching_ids, default=None)
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    scan_df = warc.scan_archives(session, str(archive_dir))
    assert Counter(rows_of(warc.resolve_revisits(warc.records(scan_df)))) == Counter(
        expected
    )
    assert warc.get_corrupt_ranges(scan_df).isEmpty()

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: ") == len(rows)
        and decompressed.count(b"\r\n\r\ncopy") == 2
    )


def test_write_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(i, None, html) for i, html in enumerate(["a", "a", "bb", "bb"])],
        PAGES_SCHEMA,
    )
    for name, input_df, expected in [
        ("some", pages_df, [3]),
        ("none", create_df(spark, [], PAGES_SCHEMA), []),
    ]:
        warc.write_archives(input_df, f"{tmp_path}/{name}", min_revisit_bytes=2)
        records_df = warc.records(warc.scan_archives(spark, f"{tmp_path}/{name}"))
        resolved_rows = warc.resolve_revisits(records_df).collect()
        assert [
            row.page_id for row in resolved_rows if row.record_type == "revisit"
        ] == expected


def test_archived_page_digests_match_sample_data(spark, medium_dir):
    actual = collect_by_key(
        jobs.archived_pages(spark, medium_dir), "page_id", "payload_digest"
    )
    html_by_id = read_column_by_id(medium_dir, "pages", "html")
    assert actual == {
        page_id: digest(html.encode()) for page_id, html in html_by_id.items()
    }
