from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duesbook import Period
from duesbook.sources.schemas import LONG, TEXT, build_schema
from duesbook.sources.scratch import materialize, new_scratch_path
from duesbook.sources.store import (
    StoreTransaction,
    MissingResultError,
    ResultStore,
    StoredTable,
)
from duesbook.sources.tables import read_table
from tests.tables import collect_by_key, rows_of

NUMBERS_TABLE = StoredTable("numbers", build_schema(id=LONG))
COUNTS_TABLE = StoredTable(
    "tally",
    build_schema(id=LONG, seen=LONG),
    merge=lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen")),
)
APRIL = Period.of(2019, "APR")
DECEMBER = Period.of(2019, "DEC")


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: ResultStore(spark, str(tmp_path / "the store"))


def test_write_overwrites_only_target_period(spark, open_store):
    for period, number in [(APRIL, 1), (DECEMBER, 2), (DECEMBER, 3)]:
        with open_store().publish() as txn:
            txn.write(NUMBERS_TABLE, spark.range(number, number + 1), period)
    stored = open_store().read_runs(NUMBERS_TABLE, [APRIL, DECEMBER])
    assert sorted(rows_of(stored)) == [(2019, "APR", 1), (2019, "DEC", 3)]


def test_empty_period_overwrites_existing_rows(spark, open_store):
    for name in ("DEC", "APR"):
        df = spark.range(1).selectExpr("2019 AS year", f"'{name}' AS period", "id")
        with open_store().publish() as txn:
            txn.write_runs(NUMBERS_TABLE, df, [APRIL, DECEMBER])
    assert rows_of(open_store().read_runs(NUMBERS_TABLE, [APRIL, DECEMBER])) == [
        (2019, "APR", 0)
    ]


def test_failed_transaction_preserves_previous_version(spark, open_store):
    with open_store().publish() as txn:
        txn.write(NUMBERS_TABLE, spark.range(1), APRIL)
    with pytest.raises(InterruptedError), open_store().publish() as txn:
        txn.write(NUMBERS_TABLE, spark.range(5), APRIL)
        txn.write(NUMBERS_TABLE, spark.range(5), DECEMBER)
        raise InterruptedError
    assert rows_of(open_store().read(NUMBERS_TABLE, APRIL)) == [(0,)]
    with pytest.raises(MissingResultError):
        open_store().read(NUMBERS_TABLE, DECEMBER)


def test_stale_writer_fails_after_concurrent_commit(spark, open_store):
    stale_store = open_store()
    concurrent_store = open_store()
    with concurrent_store.publish() as txn:
        txn.write(NUMBERS_TABLE, spark.range(1))
    with pytest.raises(FileExistsError), stale_store.publish() as txn:
        txn.write(NUMBERS_TABLE, spark.range(5))
    assert open_store().read(NUMBERS_TABLE).count() == 1


def test_appended_parts_are_merged_and_compacted(spark, open_store, monkeypatch):
    monkeypatch.setattr(StoreTransaction, "MAX_PARTS", 2)
    assert open_store().read(COUNTS_TABLE).count() == 0
    for size in range(1, 5):
        with open_store().publish() as txn:
            appended = txn.append(
                COUNTS_TABLE, spark.range(size).withColumn("seen", lit(1))
            )
        assert appended.count() == size
    assert collect_by_key(open_store().read(COUNTS_TABLE), "id", "seen") == {
        0: 4,
        1: 3,
        2: 2,
        3: 1,
    }
    oldest_part, *newer_parts = open_store().folders(COUNTS_TABLE)
    assert "version=00000003" in oldest_part and len(newer_parts) == 2
    with open_store().publish() as txn:
        txn.append(COUNTS_TABLE, appended)
    assert len(open_store().folders(COUNTS_TABLE)) == 2


def test_read_buckets_prunes_unrequested_buckets(spark, open_store):
    table = replace(COUNTS_TABLE, bucket="int(id % 10)")
    for size in (30, 3):
        with open_store().publish() as txn:
            txn.append(table, spark.range(size).withColumn("seen", lit(1)))
    pruned = open_store().read_buckets(table, {2, 7})
    assert sorted(key for key, _ in rows_of(pruned)) == [2, 2, 7, 12, 17, 22, 27]
    assert len(pruned.inputFiles()) == 3
    assert open_store().read_buckets(table, {11}).isEmpty()


def test_csv_round_trip_preserves_edge_case_strings(spark, open_store):
    # Synthetic values that CSV readers often parse incorrectly.
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a,b",
        "#a",
        "\\N",
        "null",
        "é",
    ]
    values += ["a\r\nb", "a\rb", "a\nb", "\n", "\t", "\x00", "﻿a"]
    table = StoredTable("texts", build_schema(text=TEXT, id=LONG), "csv")
    with open_store().publish() as txn:
        txn.write(
            table, spark.createDataFrame(zip(values, range(len(values))), table.schema)
        )
    assert collect_by_key(open_store().read(table), "id", "text") == dict(
        enumerate(values)
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir_even_for_small_tables(association_dir):
    context = SimpleNamespace(
        master="yarn", applicationId="a", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        read_table(cluster_session, association_dir, "partners")
