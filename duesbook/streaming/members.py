"""Streaming jobs for membership lines, new members, branch moves and recruitment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, window

from duesbook.operators.changes import latest_per_key
from duesbook.operators.cohorts import eligible_members, first_paid_dates
from duesbook.operators.history import branch_steps, with_previous_branch
from duesbook.operators.organisations import PartnerLookup, resolve_recruiter
from duesbook.operators.skew import skew_join
from duesbook.period import DECEMBER, REPORT_YEAR, Period
from duesbook.plans.copies import LINE_REPLICA
from duesbook.sources.schemas import DATE, LONG, TIMESTAMP, build_schema
from duesbook.sources.scratch import materialize
from duesbook.sources.store import StoreTransaction, StoredTable
from duesbook.sources.tables import read_table, stream_table
from duesbook.streaming.runner import (
    FILES_PER_BATCH,
    run_available_batches,
    open_stream_store,
)

_MOVE_COLUMNS = {
    "change_id": LONG,
    "member_id": LONG,
    "changed_at": TIMESTAMP,
    "from_branch_id": LONG,
    "to_branch_id": LONG,
}

# Keep every change: a late-arriving older change can turn a no-op into a branch move.
BRANCH_STEPS = StoredTable(
    "branch_steps",
    build_schema(**_MOVE_COLUMNS, revision=LONG),
    merge=lambda df: latest_per_key(df, ["member_id", "change_id"], ["revision"]),
)

# Counts only increase, so the row with the highest count is the latest.
SIGNUP_WINDOWS = StoredTable(
    "signup_windows",
    build_schema(window_start=DATE, recruiter_id=LONG, signups=LONG, own_branch=LONG),
    merge=lambda df: latest_per_key(df, ["window_start", "recruiter_id"], ["signups"]),
)


def define_new_members_table(period: Period) -> StoredTable:
    """Define the new members table. A row dated before the period acts as a tombstone."""

    def merge(df: DataFrame) -> DataFrame:
        earliest = df.groupBy("member_id").agg(
            expr("min(first_paid) AS first_paid"),
            expr("max(recruiter_id) AS recruiter_id"),
        )
        return earliest.filter(col("first_paid") >= period.new_from)

    schema = build_schema(member_id=LONG, first_paid=DATE, recruiter_id=LONG)
    return StoredTable("new_members", schema, merge=merge)


def stream_line_upserts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert line changes into a replica of the lines, leaving the source table unchanged."""
    store = open_stream_store(spark, store_dir, "stream_line_upserts")
    LINE_REPLICA.create(store, data_dir)
    changes = stream_table(spark, data_dir, "line_changes", files_per_batch)
    run_available_batches(changes, store, LINE_REPLICA.upsert)
    return LINE_REPLICA.read(store)


def stream_new_members(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the period's new members, retracting any whose pre-period paid line arrives late.

    The streaming state holds one date per partner, and each batch receives only the updated dates.
    """
    bounds = Period.of(year, period)
    table = define_new_members_table(bounds)
    partners = read_table(spark, data_dir, "partners")
    lookup = PartnerLookup(partners)

    def process_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        dates = materialize(batch, spark)
        in_period = col("first_paid") >= bounds.new_from
        new_members = eligible_members(partners).join(
            dates.filter(in_period), "member_id"
        )
        upserts = resolve_recruiter(new_members, lookup).select(table.schema.names)
        retractions = dates.filter(~in_period).join(
            txn.read(table), "member_id", "left_semi"
        )
        txn.append(table, upserts.unionByName(retractions, allowMissingColumns=True))

    lines = stream_table(spark, data_dir, "membership_lines", files_per_batch)
    started_lines = lines.filter(col("date_from") <= bounds.new_to)
    first_paid = first_paid_dates(
        started_lines, read_table(spark, data_dir, "products")
    )
    store = open_stream_store(spark, store_dir, f"stream_new_members/{bounds}")
    run_available_batches(first_paid, store, process_batch, output_mode="update")
    return store.read(table)


def stream_branch_moves(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the changes that move a member between branches, so both branches can be notified.

    A late change is inserted into the member's history by event time and corrects the next move.
    History is kept in the store, because a hot key would outgrow per-key streaming state.
    """
    partners = read_table(spark, data_dir, "partners")

    def process_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        incoming = materialize(batch, spark)
        member_ids = incoming.select("member_id").distinct()
        existing = skew_join(
            txn.read(BRANCH_STEPS),
            member_ids,
            ["member_id"],
            "left_semi",
            spread_by=["change_id"],
        )
        history = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(incoming.columns)
            .agg(expr("max(from_branch_id) AS reported_from"))
        )
        revised = with_previous_branch(history, partners).filter(
            "from_branch_id IS DISTINCT FROM reported_from"
        )
        txn.append(BRANCH_STEPS, revised.withColumn("revision", lit(txn.number)))

    store = open_stream_store(spark, store_dir, "stream_branch_moves")
    changes = stream_table(spark, data_dir, "partner_changes", files_per_batch)
    run_available_batches(branch_steps(changes), store, process_batch)
    return (
        store.read(BRANCH_STEPS)
        .filter("from_branch_id <> to_branch_id")
        .select(*_MOVE_COLUMNS)
    )


def stream_recruitment_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count sign-ups per recruiter in four-week sliding windows that start every Monday."""
    # Windows align to the Unix epoch, a Thursday, so offset them to start on Monday.
    sliding_window = window("create_date", "28 days", "7 days", startTime="4 days")
    counts = (
        stream_table(spark, data_dir, "partners", files_per_batch)
        .withColumnRenamed("recruiting_organisation_id", "recruiter_id")
        .filter("create_date IS NOT NULL AND recruiter_id IS NOT NULL")
        .groupBy(sliding_window, "recruiter_id")
        .agg(
            expr("count(*) AS signups"),
            expr("count_if(department_id = recruiter_id) AS own_branch"),
        )
        .withColumn("window_start", to_date("window.start"))
    )
    store = open_stream_store(spark, store_dir, "stream_recruitment_windows")
    run_available_batches(
        counts, store, lambda txn, batch: txn.append(SIGNUP_WINDOWS, batch), "update"
    )
    return store.read(SIGNUP_WINDOWS)
