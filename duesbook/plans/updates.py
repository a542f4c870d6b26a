"""Jobs that merge post-snapshot changes, track their history and compute payout corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duesbook.operators.changes import (
    IS_DELETE,
    apply_snapshot_changes,
    diff_tables,
    latest_changes,
)
from duesbook.operators.history import TRACKED_COLUMNS, branch_as_of, build_scd2_history
from duesbook.operators.ledger import build_ledger
from duesbook.operators.statement import (
    MEASURE_COLUMNS,
    build_statement,
    subtract_statements,
)
from duesbook.period import DECEMBER, REPORT_YEAR, Period
from duesbook.plans.copies import PARTNER_REPLICA
from duesbook.plans.payouts import (
    FIRST_LEDGER,
    LEDGER_CHANGES,
    read_current_ledger,
    write_current_ledger,
)
from duesbook.sources import schemas
from duesbook.sources.scratch import materialize
from duesbook.sources.store import ResultStore, StoredTable
from duesbook.sources.tables import read_snapshot, read_table

PARTNER_HISTORY = StoredTable(
    "partner_history",
    schemas.build_schema(
        id=schemas.LONG,
        version=schemas.INT,
        valid_from=schemas.TIMESTAMP,
        valid_to=schemas.TIMESTAMP,
        **{name: schemas.PARTNERS[name].dataType for name in TRACKED_COLUMNS},
    ),
)


def _materialize_latest_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the latest change per partner and per line to avoid recomputing them."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("partner_changes", "line_changes")
    )
    return [materialize(latest_changes(table)) for table in tables]


def merge_partner_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert partner changes into the stored partner replica and return the replica."""
    store = ResultStore(spark, store_dir)
    PARTNER_REPLICA.create(store, data_dir)
    with store.publish() as txn:
        PARTNER_REPLICA.upsert(
            txn, read_table(spark, data_dir, "partner_changes", check=True)
        )
    return PARTNER_REPLICA.read(store)


def merge_ledger_changes(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge source changes into a stored ledger and return the changed rows.

    A missing ledger is first initialised from the snapshot. A change to an organisation can
    affect any member, so the ledger is fully recomputed in one pass and diffed against the stored
    version. Only changed rows are written; ``read_current_ledger`` reads the merged result. The
    change tables must contain all changes since the snapshot.
    """
    bounds = Period.of(year, period)
    snapshot = read_snapshot(spark, data_dir)
    store = ResultStore(spark, store_dir)
    if not store.has(FIRST_LEDGER, bounds):
        write_current_ledger(snapshot, bounds, store)

    updated_ledger = build_ledger(
        apply_snapshot_changes(snapshot, *_materialize_latest_changes(spark, data_dir)),
        bounds,
    )
    ledger_diff = diff_tables(
        read_current_ledger(store, bounds), updated_ledger, "member_id"
    )
    with store.publish() as txn:
        versioned_diff = ledger_diff.withColumn("revision", lit(txn.number))
        return txn.append(LEDGER_CHANGES, versioned_diff, bounds).drop("revision")


def statement_corrections(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Compute the additional payments and recoveries caused by post-snapshot changes."""
    bounds = Period.of(year, period)
    snapshot = read_snapshot(spark, data_dir)
    updated_snapshot = apply_snapshot_changes(
        snapshot, *_materialize_latest_changes(spark, data_dir)
    )
    has_changes = " OR ".join(f"{measure} <> 0" for measure in MEASURE_COLUMNS)
    status = f"""CASE WHEN NOT in_earlier THEN 'added' WHEN NOT in_later THEN 'removed'
        WHEN {has_changes} THEN 'changed' END"""
    return (
        subtract_statements(
            build_statement(updated_snapshot, bounds), build_statement(snapshot, bounds)
        )
        .selectExpr(*schemas.STATEMENT.names, f"{status} AS status")
        .filter("status IS NOT NULL")
    )


def partner_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 partner table for point-in-time affiliations and rates."""
    partners = read_table(spark, data_dir, "partners")
    changes = read_table(spark, data_dir, "partner_changes")
    store = ResultStore(spark, store_dir)
    with store.publish() as txn:
        txn.write(PARTNER_HISTORY, build_scd2_history(partners, changes))
    return store.read(PARTNER_HISTORY)


def branch_at_line_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-delete line change with the member's branch as of the change timestamp."""
    line_changes = (
        read_table(spark, data_dir, "line_changes")
        .filter(f"NOT {IS_DELETE}")
        .selectExpr("change_id", "id AS line_id", "partner", "changed_at")
        .distinct()
    )
    partners = read_table(spark, data_dir, "partners")
    return branch_as_of(
        line_changes, partners, read_table(spark, data_dir, "partner_changes")
    )
