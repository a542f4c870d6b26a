"""Member-level reports: new members, renewals and the organisations credited for them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.functions.membership import has_paid_by
from duesbook.operators import cohorts
from duesbook.operators.ledger import build_ledger
from duesbook.operators.organisations import (
    ORGANISATION_COLUMNS,
    PartnerLookup,
    resolve_members,
)
from duesbook.period import APRIL, DECEMBER, REPORT_YEAR, Period
from duesbook.sources.tables import read_snapshot, read_table


def ledger_preview(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Build a period's ledger for inspection or downstream reports, without persisting it."""
    return build_ledger(read_snapshot(spark, data_dir), Period.of(year, period))


def paid_membership_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid lines for membership products across all years."""
    lines = read_table(spark, data_dir, "membership_lines")
    return cohorts.paid_lines(lines, read_table(spark, data_dir, "products"))


def new_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return members whose first paid membership starts in the period."""
    return cohorts.new_members(read_snapshot(spark, data_dir), Period.of(year, period))


def renewal_candidates(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return renewal candidates: eligible members whose paid coverage extends into the year."""
    snapshot = read_snapshot(spark, data_dir)
    return cohorts.renewal_candidates(snapshot, Period.of(year)).select("member_id")


def renewed_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the renewal cohort: candidates who meet the minimum tenure and are not new."""
    return cohorts.renewed_members(
        read_snapshot(spark, data_dir), Period.of(year, period)
    )


def member_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve payee organisations and rates for all partners, including those not in the ledger."""
    partners = read_table(spark, data_dir, "partners")
    resolved = resolve_members(
        cohorts.as_members(partners), partners, PartnerLookup(partners)
    )
    return resolved.select("member_id", *ORGANISATION_COLUMNS)


def payment_cutoff(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = APRIL,
    cutoff: date | None = None,
) -> DataFrame:
    """Exclude late payers from the ledger so that no advance is paid on fees not yet received.

    ``cutoff`` defaults to the last day of the period.
    """
    cutoff = cutoff or Period.of(year, period).new_to
    return ledger_preview(spark, data_dir, year, period).filter(has_paid_by(cutoff))


def cancellation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's latest line cancellation date, or null if there is none."""
    members = cohorts.as_members(read_table(spark, data_dir, "partners")).select(
        "member_id"
    )
    cancellations = cohorts.cancellation_dates(
        read_table(spark, data_dir, "membership_lines")
    )
    return members.join(cancellations, "member_id", "left")
