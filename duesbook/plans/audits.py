"""Audit jobs that trace members, drill down into bonuses and reconcile a run's totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from duesbook.functions import membership
from duesbook.functions.money import AMOUNT, sum_or_zero
from duesbook.operators import cohorts
from duesbook.operators.ledger import build_ledgers, ledger_groups
from duesbook.operators.ledger_checks import (
    draw_stratified_sample,
    find_duplicate_members,
    recruiter_totals,
)
from duesbook.operators.organisations import (
    BRANCH_LINKS,
    PartnerLookup,
    resolve_branch,
    resolve_recruiter,
)
from duesbook.operators.statement import (
    aggregate_earnings,
    join_earnings,
    get_active_organisations,
    statement_from_earnings,
)
from duesbook.period import APRIL, DECEMBER, REPORT_YEAR, Period
from duesbook.plans.members import ledger_preview
from duesbook.plans.payouts import get_april_period_as_of
from duesbook.rules import BRANCH_TIER, NO_ORGANISATION, UNKNOWN, Run
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_snapshot

# Default arguments for the spot checks.
TRACED_MEMBERS = (9, 105, 777, *range(1000001, 1000011))
CHECKED_RECRUITER = "Velquiras Marsh"
SEARCHED_TEXT = "Marsh"


def member_audit_view(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Enrich the ledger with the dates and status from each member's record for auditing."""
    snapshot = read_snapshot(spark, data_dir)
    audit_columns = [
        "membership_state",
        expr(membership.CREATED_OR_START).alias("created_or_start"),
        "membership_start",
        "membership_stop",
        "membership_pay_date",
        "membership_renewal_date",
        "membership_end",
        "membership_cancel",
    ]
    ledger = build_ledgers(
        snapshot, [Run(Period.of(year, period))], extra=audit_columns
    )
    cancellations = cohorts.cancellation_dates(snapshot.lines)
    return ledger.join(cancellations, "member_id", "left").withColumn(
        "partner_active", col("active")
    )


def duplicate_ledger_rows(
    spark: SparkSession, data_dir: str, table: str = "ledger"
) -> DataFrame:
    """Find duplicate members in an external Parquet ledger table."""
    return find_duplicate_members(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def bonus_without_recruiter(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Find bonuses that cannot be attributed because the recruiter name is an empty string."""
    ledger = ledger_preview(spark, data_dir, year, period)
    return ledger.filter("recruiter_name = '' AND bonus_rate <> 0")


def recruiter_drilldown(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    name: str = CHECKED_RECRUITER,
) -> DataFrame:
    """Return ledger rows with a positive bonus rate whose recruiter name equals ``name``."""
    ledger = ledger_preview(spark, data_dir, year, period)
    return ledger.filter(col("recruiter_name") == name).filter("bonus_rate > 0")


def recruiter_name_search(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    text: str = SEARCHED_TEXT,
) -> DataFrame:
    """Aggregate recruits and bonuses by recruiter name and rate, for names containing ``text``."""
    ledger = ledger_preview(spark, data_dir, year, period)
    return recruiter_totals(ledger.filter(col("recruiter_name").contains(text)))


def member_trace(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    member_ids: Sequence[int] = TRACED_MEMBERS,
) -> DataFrame:
    """Trace the given members from source record to ledger, to answer questions from branches."""
    snapshot = read_snapshot(spark, data_dir)
    lines = snapshot.lines.filter(col("partner").isin(*member_ids))
    partners = cohorts.as_members(snapshot.partners.filter(col("id").isin(*member_ids)))
    runs = [Run(Period.of(year, period))]
    paid_lines = cohorts.paid_lines(lines, snapshot.products)
    histories = cohorts.aggregate_per_member(paid_lines, *cohorts.line_aggregates(runs))
    stages = cohorts.with_cohort(
        partners.join(histories, "member_id", "left"), runs
    ).selectExpr(
        "member_id",
        """stack(4,
            true,                  'partner',   member_id, name,   membership_start,
            is_new,                'new',       member_id, NULL,   first_paid,
            eligible AND renewing, 'candidate', member_id, NULL,   NULL,
            cohort IS NOT NULL,    'ledger',    member_id, cohort, membership_pay_date
        ) AS (reached, stage, record_id, detail, stage_date)""",
    )
    line_stage = lines.selectExpr("partner", "'line'", "id", "state", "date_from")
    return stages.filter("reached").drop("reached").union(line_stage)


def branch_headcount(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return a control total of members credited to branches, including unlisted branches."""
    snapshot = read_snapshot(spark, data_dir)
    earnings = aggregate_earnings(
        ledger_groups(snapshot, [Run(Period.of(year, period))])
    )
    branches = get_active_organisations(snapshot.partners).filter(
        col("tier") == BRANCH_TIER
    )
    return join_earnings(branches, earnings).agg(expr("sum(members) AS members"))


def statement_reconciliation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Reconcile each organisation's ledger earnings with its statement total.

    A negative ``difference`` is an underpayment, e.g. to an unlisted organisation. A positive
    one is a duplicate payment, e.g. to an organisation with the same name as another.
    """
    snapshot = read_snapshot(spark, data_dir)
    earnings = materialize(
        aggregate_earnings(ledger_groups(snapshot, [Run(Period.of(year, period))]))
    )
    statement = statement_from_earnings(earnings, snapshot.partners)
    # New members whose recruiter name is unknown earn a remittance instead of a bonus.
    amounts = (
        earnings.filter(f"recruiter_name IS DISTINCT FROM '{UNKNOWN}'")
        .select("org_id", "role", "amount")
        .unionByName(
            statement.selectExpr("org_id", "'stated' AS role", "total AS amount")
        )
        .filter(col("org_id") != NO_ORGANISATION)
    )
    role_by_column = {
        "branch_earned": "branch",
        "umbrella_earned": "umbrella",
        "bonus_earned": "recruiter",
        "stated": "stated",
    }
    role_totals = [
        sum_or_zero(expr(f"if(role = '{role}', amount, NULL)")).alias(name)
        for name, role in role_by_column.items()
    ]
    difference = expr("stated - branch_earned - umbrella_earned - bonus_earned").cast(
        AMOUNT
    )
    return (
        amounts.groupBy("org_id")
        .agg(expr("bool_or(role = 'stated') AS on_statement"), *role_totals)
        .withColumn("difference", difference)
    )


def uncounted_paying_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's paying members excluded from its ledger, with the first matching reason."""
    bounds = Period.of(year)
    snapshot = read_snapshot(spark, data_dir)
    overlaps_year = (col("date_from") <= bounds.year_end) & (
        col("date_to") >= bounds.year_start
    )
    payers = cohorts.aggregate_per_member(
        cohorts.paid_lines(snapshot.lines, snapshot.products),
        *cohorts.line_aggregates([Run(bounds)]),
        bool_or(overlaps_year).alias("paid_in_year"),
    ).filter("paid_in_year")
    members = payers.join(snapshot.partners, expr("member_id = id"), "left")
    reason = """CASE WHEN id IS NULL THEN 'unknown_partner'
        WHEN eligible IS NOT TRUE THEN 'not_eligible'
        WHEN renewing IS NOT TRUE THEN 'outside_cutoff'
        WHEN membership_start IS NULL THEN 'no_start_date'
        ELSE 'short_tenure' END"""
    excluded = cohorts.with_cohort(members, [Run(bounds)]).filter("cohort IS NULL")
    return excluded.selectExpr("member_id", f"{reason} AS reason", "first_paid")


def april_rerun_drift(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    run_day: date | None = None,
) -> DataFrame:
    """Find members whose April cohort changes because of lines entered after the original run."""
    snapshot = read_snapshot(spark, data_dir)
    cohort_changes = cohorts.compare_cohorts(
        snapshot,
        keep=[*BRANCH_LINKS, "recruiting_organisation_id"],
        stored_cohort=Run(get_april_period_as_of(year, run_day)),
        rerun_cohort=Run(Period.of(year, APRIL)),
    ).filter("stored_cohort IS DISTINCT FROM rerun_cohort")
    lookup = PartnerLookup(snapshot.partners)
    return resolve_recruiter(resolve_branch(cohort_changes, lookup), lookup).select(
        "member_id",
        "stored_cohort",
        "rerun_cohort",
        "branch_id",
        "recruiter_id",
        "bonus_rate",
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    size: int = 5,
) -> DataFrame:
    """Draw a reproducible, weighted sample of the ledger, stratified by branch and cohort.

    For example, the sort key for member 42 in December 2019 is the SHA-256 of ``2019-DEC:42``.
    """
    ledger = ledger_preview(spark, data_dir, year, period)
    return draw_stratified_sample(
        ledger, ["branch_id", "cohort"], size, seed=f"{Period.of(year, period)}:"
    )
