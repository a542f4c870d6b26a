"""Streaming jobs for journal entries. Redeliveries are deduplicated however late they arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, to_date

from duesbook.functions.money import CENTS, sum_or_zero
from duesbook.operators.organisations import PartnerLookup, sum_by_branch
from duesbook.operators.payments import as_billed_lines
from duesbook.operators.skew import skew_join
from duesbook.rules import ACCOUNTING_START_DATE
from duesbook.sources import schemas
from duesbook.sources.schemas import BOOLEAN, DATE, LONG, PRICE, TIMESTAMP, build_schema
from duesbook.sources.scratch import materialize
from duesbook.sources.store import StoreTransaction, StoredTable
from duesbook.sources.tables import read_table, stream_table
from duesbook.streaming.runner import (
    FILES_PER_BATCH,
    run_available_batches,
    open_stream_store,
)

TERM_DAYS = 45
PAYMENT_TERM = f"INTERVAL {TERM_DAYS} DAYS"
SNAPSHOT_DAY = date(2020, 2, 1)


def _aggregate_daily_payments(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy("day", key).agg(
        F.sum("entries").alias("entries"),
        sum_or_zero("received", CENTS).alias("received"),
        sum_or_zero("refunded", CENTS).alias("refunded"),
    )


def _aggregate_payment_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line_id", "billed_at").agg(
        sum_or_zero("payments", "bigint").alias("payments"),
        sum_or_zero("received", CENTS).alias("received"),
        F.min("first_payment").alias("first_payment"),
    )


DAILY_TOTALS = StoredTable(
    "daily_totals",
    build_schema(
        day=DATE,
        branch_id=LONG,
        entries=LONG,
        received=schemas.CENTS,
        refunded=schemas.CENTS,
    ),
    merge=lambda rows: _aggregate_daily_payments(rows, "branch_id"),
)

# A bucket spans one payment term, so a bill's on-time payments are in its own bucket or the next.
BILLS_AND_PAYMENTS = StoredTable(
    "bills_and_payments",
    build_schema(
        is_bill=BOOLEAN, id=LONG, line_id=LONG, create_date=TIMESTAMP, credit=PRICE
    ),
    merge=lambda rows: rows,
    bucket=f"int(floor(unix_date(CAST(create_date AS date)) / {TERM_DAYS}))",
)

MATCHES = StoredTable(
    "matches",
    build_schema(
        line_id=LONG,
        billed_at=TIMESTAMP,
        payments=LONG,
        received=schemas.CENTS,
        first_payment=TIMESTAMP,
    ),
    merge=_aggregate_payment_matches,
)


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Emit each entry once, in the first batch that contains it. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of an entry to one task. An aggregation
    keeps the same state, but combines duplicates map-side before the shuffle.
    """
    # In a stream, current_timestamp() is the batch timestamp, even when the batch is replayed.
    return (
        entries.withColumn("batch_time", current_timestamp())
        .groupBy("id", "line_id", "create_date", "credit")
        .agg(expr("min(batch_time) = max(batch_time) AS is_first"))
        .filter("is_first")
    )


def _left_join_prefiltered(
    totals: DataFrame, large_df: DataFrame, key: str
) -> DataFrame:
    """Left-join a large table, semi-joining it first to avoid shuffling it for a small batch."""
    return totals.join(large_df.join(totals, key, "left_semi"), key, "left")


def stream_daily_payments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate receipts, refunds and entry counts by day and branch.

    Each batch is aggregated by line, then partner, then branch, so every join sees at most one row
    per day for any join key.
    """
    lines = as_billed_lines(read_table(spark, data_dir, "membership_lines"))
    partners = read_table(spark, data_dir, "partners")
    lookup = PartnerLookup(partners)

    def process_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        per_line = materialize(_aggregate_daily_payments(batch, "line_id"), spark)
        per_partner = materialize(
            _aggregate_daily_payments(
                _left_join_prefiltered(per_line, lines, "line_id"), "partner"
            )
        )
        members = _left_join_prefiltered(
            per_partner, partners.withColumnRenamed("id", "partner"), "partner"
        )
        measures = {name: col(name) for name in ("entries", "received", "refunded")}
        txn.append(DAILY_TOTALS, sum_by_branch(members, lookup, ["day"], **measures))

    entries = (
        _deduplicate_entries(
            stream_table(spark, data_dir, "move_lines", files_per_batch)
        )
        .filter("create_date IS NOT NULL")
        .selectExpr(
            "CAST(create_date AS date) AS day",
            "line_id",
            "1 AS entries",
            "greatest(credit, 0) AS received",
            "greatest(-credit, 0) AS refunded",
        )
    )
    store = open_stream_store(spark, store_dir, "stream_daily_payments")
    run_available_batches(entries, store, process_batch, output_mode="update")
    return store.read(DAILY_TOTALS)


def _select_bills(events: DataFrame) -> DataFrame:
    return events.filter("is_bill").selectExpr("line_id", "create_date AS billed_at")


def _match_payments_within_term(events: DataFrame, bills: DataFrame) -> DataFrame:
    return (
        skew_join(
            events.filter("NOT is_bill"), bills, ["line_id"], "inner", spread_by=["id"]
        )
        .filter(f"create_date BETWEEN billed_at AND billed_at + {PAYMENT_TERM}")
        .selectExpr(
            "line_id",
            "billed_at",
            "1 AS payments",
            "credit AS received",
            "create_date AS first_payment",
        )
    )


def stream_payment_matches(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DAY,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each billed line to its payments within 45 days, and flag overdue lines.

    A line and its payment may arrive in either order and are matched once both have arrived. Both
    sides are buffered in the store so that a hot key can be spread across tasks, which the keyed
    state of a stream-stream join would not allow. Events are bucketed by date, and a batch reads
    only the buckets within one payment term of its events. The same buckets are used to deduplicate
    redelivered entries, so the streaming query itself is stateless.
    """

    def process_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        incoming = materialize(batch.distinct(), spark)
        batch_buckets = BILLS_AND_PAYMENTS.buckets_of(incoming)
        buckets_to_read = {
            bucket + offset for bucket in batch_buckets for offset in (-1, 0, 1)
        }
        existing = store.read_buckets(BILLS_AND_PAYMENTS, buckets_to_read)
        deduplicated = incoming.join(existing, ["is_bill", "id"], "left_anti")
        new_events = txn.append(BILLS_AND_PAYMENTS, deduplicated)
        new_payment_matches = _match_payments_within_term(
            new_events, _select_bills(existing.unionByName(new_events))
        )
        matches = new_payment_matches.unionByName(
            _match_payments_within_term(existing, _select_bills(new_events))
        )
        updates = matches.unionByName(
            _select_bills(new_events), allowMissingColumns=True
        )
        txn.append(MATCHES, _aggregate_payment_matches(updates))

    bills = (
        stream_table(spark, data_dir, "membership_lines", files_per_batch)
        .filter(to_date("create_date") >= ACCOUNTING_START_DATE)
        .selectExpr("true AS is_bill", "id", "id AS line_id", "create_date")
    )
    payments = (
        stream_table(spark, data_dir, "move_lines", files_per_batch)
        .filter("credit > 0 AND line_id IS NOT NULL AND create_date IS NOT NULL")
        .selectExpr("false AS is_bill", "id", "line_id", "create_date", "credit")
    )
    store = open_stream_store(spark, store_dir, "stream_payment_matches")
    events = bills.unionByName(payments, allowMissingColumns=True)
    run_available_batches(events, store, process_batch)
    is_past_due = expr(f"billed_at + {PAYMENT_TERM}") < lit(as_of).cast("timestamp_ntz")
    return store.read(MATCHES).withColumn(
        "overdue", (col("payments") == 0) & is_past_due
    )
