"""Row-level values derived by the business rules: dates, predicates, defaults and rounding.

These jobs explain to a branch how a member was classified, without running a statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from duesbook.functions import membership
from duesbook.functions.money import CENTS
from duesbook.operators import cohorts
from duesbook.operators.ledger import ledger_groups
from duesbook.operators.organisations import (
    BRANCH_LINKS,
    ORGANISATION_COLUMNS,
    PartnerLookup,
    resolve_members,
)
from duesbook.operators.statement import aggregate_earnings
from duesbook.period import APRIL, DECEMBER, REPORT_YEAR, Period
from duesbook.plans.members import ledger_preview, paid_membership_lines
from duesbook.plans.variants import LISTED_PRODUCTS
from duesbook.rules import Run
from duesbook.sources.tables import read_snapshot, read_table


def tenure_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each member reaches six months of tenure and their first renewal year."""
    members = cohorts.as_members(read_table(spark, data_dir, "partners"))
    return members.filter("membership_start IS NOT NULL").selectExpr(
        "member_id",
        "membership_start",
        "add_months(membership_start, 6) AS tenure_reached",
        "year(add_months(membership_start, 6)) + 1 AS first_renewal_year",
    )


def first_counted_periods(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the first period of the year in which each payer counts as new, or null if none."""
    snapshot = read_snapshot(spark, data_dir)
    in_april = membership.in_new_member_window("first_paid", Period.of(year, APRIL))
    in_december = membership.in_new_member_window(
        "first_paid", Period.of(year, DECEMBER)
    )
    first_period = when(in_april, APRIL).when(in_december, DECEMBER)
    payers = cohorts.first_paid_dates(snapshot.lines, snapshot.products)
    return payers.withColumn("first_period", first_period)


def line_test_results(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Evaluate every date predicate per paid line; null means it fails on a missing date."""
    bounds = Period.of(year, period)
    return paid_membership_lines(spark, data_dir).select(
        col("id").alias("line_id"),
        col("membership_id").isin(*LISTED_PRODUCTS).alias("listed_product"),
        membership.in_new_member_window("date_from", bounds).alias("starts_in_period"),
        membership.covers_year(bounds).alias("covers_year"),
        membership.in_renewal_window(bounds).alias("in_renewal_window"),
    )


def defaulted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's optional fields before and after defaults are applied."""
    partners = read_table(spark, data_dir, "partners")
    return resolve_members(
        cohorts.as_members(partners), partners, PartnerLookup(partners)
    ).select(
        "member_id",
        "inactive_id",
        expr(membership.ARCHIVE_REASON).alias("reason_id"),
        "create_date",
        expr(membership.CREATED_OR_START).alias("created_or_start"),
        *BRANCH_LINKS,
        "recruiting_organisation_id",
        *ORGANISATION_COLUMNS,
    )


def ledger_as_text(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the ledger with ``new_member_id`` and ``active`` cast to strings for spreadsheets."""
    string_casts = {
        name: col(name).cast("string") for name in ("new_member_id", "active")
    }
    return ledger_preview(spark, data_dir, year, period).withColumns(string_casts)


def rounding_gains(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Compute the gain or loss per organisation and role from rounding rates before summing."""
    snapshot = read_snapshot(spark, data_dir)
    earnings = aggregate_earnings(
        ledger_groups(snapshot, [Run(Period.of(year, period))])
    )
    return (
        earnings.join(snapshot.partners.withColumnRenamed("id", "org_id"), "org_id")
        .selectExpr(
            "role",
            "org_id",
            "members",
            "if(role = 'recruiter', remittance_new_member, remittance_exist_member) AS stored_rate",
            "amount",
        )
        .withColumn("rounding_gain", expr("amount - members * stored_rate").cast(CENTS))
    )
