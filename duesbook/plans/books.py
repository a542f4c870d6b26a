"""Reconcile membership lines with accounting entries for payments and refunds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, to_date, when

from duesbook.functions.membership import (
    covers_year,
    has_paid_by,
    in_new_member_window,
    is_paid,
)
from duesbook.functions.money import AMOUNT, CENTS
from duesbook.operators import payments
from duesbook.operators.cohorts import membership_product_lines, aggregate_per_member
from duesbook.operators.ledger import as_groups, build_ledgers
from duesbook.operators.organisations import PartnerLookup
from duesbook.operators.runs import explode_variants
from duesbook.operators.statement import sort_statement, statement_from_groups
from duesbook.period import APRIL, REPORT_YEAR, Period
from duesbook.plans.members import ledger_preview, paid_membership_lines
from duesbook.rules import ACCOUNTING_START_DATE, Run
from duesbook.sources.schemas import SOURCE_SCHEMAS
from duesbook.sources.store import ResultStore, StoredTable
from duesbook.sources.tables import read_snapshot, read_table

CUTOFF_BASES = ("payment", "reconciliation")

UNMATCHED_ENTRIES = StoredTable("unmatched_entries", SOURCE_SCHEMAS["move_lines"])


def reconciliation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid membership line's last reconciliation date, defaulting to its start date."""
    lines = paid_membership_lines(spark, data_dir)
    dated_lines = payments.with_reconciliation(
        lines, read_table(spark, data_dir, "move_lines")
    )
    return dated_lines.select(
        "line_id", "partner", "date_from", "rec_date", "reconciled"
    )


def reconciliation_cutoff(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = APRIL,
    cutoff: date | None = None,
) -> DataFrame:
    """Return ledger rows for members whose fee for the year was reconciled by the cutoff date.

    ``payment_cutoff`` uses a member's latest payment date, which the next renewal overwrites. This
    job uses the earliest ``rec_date`` among that year's lines, so it also works for past years.
    An unreconciled line counts only if it predates ``ACCOUNTING_START_DATE``, in which case its
    start date is used. ``reconciled`` is false for members who qualify only through such lines.
    """
    bounds = Period.of(year, period)
    payers = _reconciled_payers(spark, data_dir, bounds, cutoff or bounds.new_to)
    return ledger_preview(spark, data_dir, year, period).join(payers, "member_id")


def _reconciled_payers(
    spark: SparkSession, data_dir: str, period: Period, cutoff: date
) -> DataFrame:
    applies_to_year = covers_year(period) | in_new_member_window("date_from", period)
    lines = paid_membership_lines(spark, data_dir).filter(applies_to_year)
    dated_lines = payments.with_reconciliation(
        lines, read_table(spark, data_dir, "move_lines")
    )
    is_legacy = coalesce(to_date("create_date"), "date_from") < ACCOUNTING_START_DATE
    within_cutoff = dated_lines.filter(
        (col("reconciled") | is_legacy) & (col("rec_date") <= cutoff)
    )
    return aggregate_per_member(
        within_cutoff,
        expr(
            "coalesce(min(rec_date) FILTER (WHERE reconciled), min(rec_date)) AS rec_date"
        ),
        expr("bool_or(reconciled) AS reconciled"),
    )


def statement_after_cutoff(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = APRIL,
    cutoff: date | None = None,
    basis: str | None = None,
) -> DataFrame:
    """Build the statement for members who paid by the cutoff date, with the amount withheld.

    ``basis`` is ``payment`` (see ``payment_cutoff``) or ``reconciliation`` (see
    ``reconciliation_cutoff``). If it is omitted, both are returned. Nothing is persisted.
    """
    if basis not in (None, *CUTOFF_BASES):
        raise ValueError(
            f"Unknown basis {basis!r}: expected one of {', '.join(CUTOFF_BASES)}"
        )
    bounds = Period.of(year, period)
    cutoff = cutoff or bounds.new_to
    snapshot = read_snapshot(spark, data_dir)
    lookup = PartnerLookup(snapshot.partners)
    ledger = build_ledgers(snapshot, [Run(bounds)], directory=lookup)
    filters = {"uncut": lit(True)}
    if basis != "reconciliation":
        filters["payment"] = has_paid_by(cutoff)
    if basis != "payment":
        payers = _reconciled_payers(spark, data_dir, bounds, cutoff)
        ledger = ledger.join(payers, "member_id", "left")
        filters["reconciliation"] = isnotnull("rec_date")

    variants = [
        {"basis": name, "stays": predicate} for name, predicate in filters.items()
    ]
    groups = as_groups(explode_variants(ledger, variants).filter("stays"))
    statements = statement_from_groups(
        groups, lookup.partners, labels=[{"basis": n} for n in filters]
    )
    uncut_total = F.max(expr("if(basis = 'uncut', total, NULL)")).over(
        Window.partitionBy("org_id")
    )
    comparison = statements.withColumn("uncut_total", uncut_total).filter(
        "basis <> 'uncut'"
    )
    held_back = expr("uncut_total - total").cast(AMOUNT)
    return sort_statement(comparison.withColumn("held_back", held_back), ["basis"])


def renewal_invoice_runs(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Find the dates in each year when the following year's renewals were invoiced in bulk.

    A bulk invoicing date has at least ``min_share`` of the year's invoices for the next 1 January.
    ``renewal_to`` is the day before the first such date; pass it to ``period_overrides``.
    """
    snapshot = read_snapshot(spark, data_dir)
    daily_counts = (
        membership_product_lines(snapshot.lines, snapshot.products)
        .filter("date_from = add_months(trunc(CAST(create_date AS date), 'year'), 12)")
        .groupBy(to_date("create_date").alias("day"))
        .agg(expr("count(*) AS invoices"))
        .withColumn("year", F.year("day"))
        .withColumn(
            "advance_invoices", F.sum("invoices").over(Window.partitionBy("year"))
        )
    )
    return (
        daily_counts.filter(col("invoices") / col("advance_invoices") >= min_share)
        .groupBy("year", "advance_invoices")
        .agg(
            expr("sum(invoices) AS bulk_invoices"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("date_sub(min(day), 1) AS renewal_to"),
        )
    )


def payment_matching(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the expected and received amounts for each line and assign a ``status``.

    Includes lines with accounting entries and paid lines created since ``ACCOUNTING_START_DATE``.
    Entries with no matching line are written to a separate table.
    """
    lines = read_table(spark, data_dir, "membership_lines")
    entries = read_table(spark, data_dir, "move_lines")
    with ResultStore(spark, store_dir).publish() as txn:
        txn.write(UNMATCHED_ENTRIES, payments.unmatched_entries(entries, lines))

    should_have_entries = is_paid() & (to_date("create_date") >= ACCOUNTING_START_DATE)
    status = expr("""CASE WHEN entries = 0 THEN 'no_entries'
                WHEN expected IS NULL THEN 'no_price'
                WHEN received = expected THEN 'settled'
                WHEN received < expected THEN 'short'
                ELSE 'excess' END""")
    return (
        payments.as_billed_lines(lines)
        .join(payments.receipts(entries), "line_id", "left")
        .filter(isnotnull("entries") | should_have_entries)
        .select(
            "line_id",
            "partner",
            expr("coalesce(entries, 0) AS entries"),
            expr(f"CAST(coalesce(received, 0) AS {CENTS}) AS received"),
            when(is_paid(), col("member_price"))
            .otherwise(0)
            .cast(CENTS)
            .alias("expected"),
        )
        .withColumn("status", status)
    )
