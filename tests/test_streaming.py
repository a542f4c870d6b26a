"""Tests that streams match batch results regardless of micro-batch boundaries and failures."""

import os
import time
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from duesbook.catalog import JOBS
from duesbook.operators import skew
from duesbook.sources.store import StoreTransaction, MissingResultError, ResultStore
from duesbook.streaming import statement as statement_stream
from duesbook.streaming.runner import STATE_STORE_SETTINGS, open_stream_store
from tests import association, odd_rows
from tests.association import to_decimal, line
from tests.tables import (
    add_file,
    assert_matches_sql,
    collect_by_key,
    count_parquet_rows,
    rows_of,
    get_reference_sql,
    write_tables,
)

STREAMED_TABLES = {
    "stream_statement": ["partner_changes", "line_changes"],
    "stream_line_upserts": ["line_changes"],
    "stream_new_members": ["membership_lines"],
    "stream_branch_moves": ["partner_changes"],
    "stream_recruitment_windows": ["partners"],
    "stream_daily_payments": ["move_lines"],
    "stream_payment_matches": ["membership_lines", "move_lines"],
}


@contextmanager
def stop_at_batch(stopped_batch, after_publishing):
    """Inject and expect a stream failure just before or after a written batch is committed."""
    publish = ResultStore.publish

    @contextmanager
    def publish_with_failure(store, batch_id=None):
        with publish(store, batch_id) as txn:
            yield txn
            if batch_id == stopped_batch and not after_publishing:
                raise RuntimeError("stopped on purpose")
        if batch_id == stopped_batch:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ResultStore, "publish", publish_with_failure)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            yield


@pytest.mark.parametrize(
    ("name", "streamed"), STREAMED_TABLES.items(), ids=STREAMED_TABLES
)
def test_handles_late_data_duplicates_and_restarts(
    spark, tmp_path, monkeypatch, name, streamed
):
    monkeypatch.setattr(StoreTransaction, "MAX_PARTS", 2)
    job = JOBS[name]
    tables = odd_rows.tables()
    data_dir = str(tmp_path / "data")

    def write_input_batch(index):
        for table in streamed:
            # Backdate each batch's files to a month before those of the previous batch.
            mtime = time.time() - index * 30 * 24 * 3600
            os.utime(add_file(data_dir, table, tables[table][index::3]), (mtime, mtime))

    def run_stream():
        return job(
            spark, data_dir, store_dir=str(tmp_path / "store"), files_per_batch=1
        )

    for table in tables.keys() - streamed:
        add_file(data_dir, table, tables[table])
    write_input_batch(0)
    assert_matches_sql(run_stream(), data_dir, get_reference_sql(job))

    write_input_batch(1)
    write_input_batch(2)
    with stop_at_batch(1, after_publishing=True):
        run_stream()
    with stop_at_batch(2, after_publishing=False):
        run_stream()
    assert_matches_sql(run_stream(), data_dir, get_reference_sql(job))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_statement_is_available_before_first_change_event(spark, tmp_path):
    for table, rows in association.tables().items():
        add_file(tmp_path, table, rows)
    for table in STREAMED_TABLES["stream_statement"]:
        Path(tmp_path, f"{table}.parquet").mkdir()
    assert (
        rows_of(JOBS["stream_statement"](spark, str(tmp_path)))
        == association.DECEMBER_STATEMENT
    )


def test_single_change_does_not_rescan_sources_or_rewrite_all_members(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **association.tables())
    store_dir = tmp_path / "store"
    JOBS["stream_statement"](spark, data_dir, store_dir=str(store_dir))
    existing_files = set(store_dir.rglob("bucket=*/*.parquet"))
    for table in ("partners", "membership_lines"):
        Path(data_dir, f"{table}.parquet", "unreadable.parquet").write_text(
            "made-up damage"
        )

    change = {"change_id": 1, "changed_at": datetime(2020, 2, 1), "op": "insert"}
    add_file(
        data_dir, "line_changes", [line(90, 115, "2019-01-01", "2019-12-31", **change)]
    )
    statement = JOBS["stream_statement"](spark, data_dir, store_dir=str(store_dir))
    assert collect_by_key(statement, "org_id", "members")[10] == 3
    assert (
        count_parquet_rows(set(store_dir.rglob("bucket=*/*.parquet")) - existing_files)
        == 2
    )


@pytest.fixture
def merged_per_task(monkeypatch):
    """Record the input row count per partition for each member merge."""
    partition_sizes = []
    merge = statement_stream._merge_members

    def merge_spy(df):
        partition_sizes.append(
            [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
        )
        return merge(df)

    monkeypatch.setattr(statement_stream, "_merge_members", merge_spy)
    return partition_sizes


def test_lines_are_aggregated_per_member_before_merge(spark, tmp_path, merged_per_task):
    job = JOBS["stream_statement"]
    tables = association.tables()
    tables["membership_lines"] = [
        line(n, 115, "2019-01-01", "2019-12-31") for n in range(1, 501)
    ]
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))
    assert sum(merged_per_task[0]) == len(tables["partners"]) + 1


def test_partition_size_stays_bounded_for_large_batches(
    spark, tmp_path, monkeypatch, merged_per_task
):
    limit, ids = 200, range(10_000, 11_000)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    job = JOBS["stream_statement"]
    tables = association.tables()
    store_dir = tmp_path / "store"
    (member,) = (row for row in tables["partners"] if row["id"] == 115)
    tables["partners"] = [*tables["partners"], *(member | {"id": n} for n in ids)]
    tables["membership_lines"] = [line(n, n, "2019-01-01", "2019-12-31") for n in ids]
    data_dir = write_tables(tmp_path / "in", **tables)
    assert_matches_sql(
        job(session, data_dir, store_dir=str(store_dir)),
        data_dir,
        get_reference_sql(job),
    )

    change = {"changed_at": datetime(2020, 2, 1), "op": "update"}
    reassigned = [
        line(n, n - n % 2, "2019-01-01", "2019-12-31", change_id=n, **change)
        for n in ids
    ]
    add_file(data_dir, "line_changes", reassigned)
    add_file(
        data_dir,
        "partner_changes",
        [member | change | {"id": n, "change_id": n} for n in ids],
    )
    assert_matches_sql(
        job(session, data_dir, store_dir=str(store_dir)),
        data_dir,
        get_reference_sql(job),
    )

    # Each updated member contributes two rows to the merge: the stored row and the change.
    assert max(size for sizes in merged_per_task for size in sizes) <= 2 * limit
    assert (
        max(
            count_parquet_rows([file]) for file in store_dir.rglob("bucket=*/*.parquet")
        )
        <= limit
    )


def test_single_payment_does_not_read_old_buckets_or_rewrite_history(spark, tmp_path):
    bills = [{"id": year, "create_date": datetime(year, 3, 1)} for year in (2018, 2019)]
    data_dir = write_tables(tmp_path / "in", membership_lines=bills)
    store_dir = tmp_path / "store"
    JOBS["stream_payment_matches"](spark, data_dir, store_dir=str(store_dir))
    existing_files = set(store_dir.rglob("*.parquet"))
    Path(min(store_dir.rglob("bucket=*")), "unreadable.parquet").write_text(
        "made-up damage"
    )

    payment = {
        "id": 1,
        "line_id": 2019,
        "credit": to_decimal("5"),
        "create_date": datetime(2019, 4, 15),
    }
    add_file(data_dir, "move_lines", [payment])
    matches = JOBS["stream_payment_matches"](spark, data_dir, store_dir=str(store_dir))
    assert collect_by_key(matches, "line_id", "payments", "overdue") == {
        2018: (0, True),
        2019: (1, False),
    }
    assert (
        count_parquet_rows(set(store_dir.rglob("part-*.parquet")) - existing_files) == 2
    )


def test_store_with_missing_checkpoint_is_rejected(spark, odd_dir, tmp_path):
    with open_stream_store(spark, str(tmp_path), "stream_daily_payments").publish(
        batch_id=3
    ):
        pass
    with pytest.raises(MissingResultError, match="lost its _checkpoint"):
        JOBS["stream_daily_payments"](spark, odd_dir, store_dir=str(tmp_path))
