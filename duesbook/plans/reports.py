"""Reports that supplement a statement: subtotals, accruals, recruiters and hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lag, least, when

from duesbook.functions.membership import earns_remittance
from duesbook.functions.money import AMOUNT, CENTS, rounded_rate, sum_or_zero
from duesbook.operators import cohorts
from duesbook.operators.graph import find_ancestors
from duesbook.operators.ledger import count_by_links, ledger_groups
from duesbook.operators.organisations import PartnerLookup, resolve_recruiter
from duesbook.operators.statement import build_statements
from duesbook.period import DECEMBER, REPORT_YEAR, Period, add_months
from duesbook.rules import NO_ORGANISATION, Run
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_snapshot, read_table


def _sum_rate_where(rate: str, condition: str = "earns") -> Column:
    """Sum ``members * rate`` over the ledger groups that match ``condition``."""
    return sum_or_zero(F.expr(f"if({condition}, members * {rate}, NULL)"))


def ledger_rollup(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Roll up the ledger by umbrella, branch and cohort, with a grand total."""
    groups = ledger_groups(
        read_snapshot(spark, data_dir), [Run(Period.of(year, period))]
    )
    # A rollup of empty input has no grand total row, so add a zero-member group to guarantee one.
    placeholder_group = spark.range(1, numPartitions=1).selectExpr("0L AS members")
    metrics = {
        "members": F.sum("members"),
        "recruited": F.expr("sum(if(earns, 0, members))"),
        "branch_amount": _sum_rate_where("branch_rate"),
        "umbrella_amount": _sum_rate_where("umbrella_rate"),
        "bonus_amount": _sum_rate_where("bonus_rate", "NOT earns"),
    }
    level_expr = "elt(bit_count(grouping_id()) + 1, 'cohort', 'branch', 'umbrella', 'all') AS level"
    return (
        groups.unionByName(placeholder_group, allowMissingColumns=True)
        .rollup("umbrella_id", "branch_id", "cohort")
        .agg(F.expr(level_expr), *(expr.alias(name) for name, expr in metrics.items()))
        .filter("members > 0 OR level = 'all'")
        .select("level", "umbrella_id", "branch_id", "cohort", *metrics)
    )


def monthly_statement_accrual(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build month-end statements with the month-over-month change in each total, for budgeting."""
    bounds = Period.of(year)
    month_ends = [add_months(bounds.year_end, month - 12) for month in range(1, 13)]
    runs = [
        Run(bounds.with_bounds(new_to=day), labels={"month_end": day})
        for day in month_ends
    ]
    previous_total = lag("total", default=0).over(
        Window.partitionBy("org_id").orderBy("month_end")
    )
    return (
        build_statements(read_snapshot(spark, data_dir), runs)
        .withColumn("total_change", (col("total") - previous_total).cast(AMOUNT))
        .drop("tier")
    )


def branch_choice_flows(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Compute member flows and remittance lost and gained per pair of default and chosen branch."""
    snapshot = read_snapshot(spark, data_dir)
    partner_lookup = PartnerLookup(snapshot.partners)
    counts = count_by_links(snapshot, [Run(Period.of(year, period))])
    transfer_counts = counts.filter("department_id <> department_choice_id")
    flows = (
        resolve_recruiter(transfer_counts, partner_lookup)
        .groupBy("department_id", "department_choice_id")
        .agg(
            F.sum("members").alias("members"),
            F.sum(when(earns_remittance(), col("members")).otherwise(0)).alias(
                "earning"
            ),
        )
    )
    flows = partner_lookup.look_up(flows, "department_id", "from_branch")
    flows = partner_lookup.look_up(flows, "department_choice_id", "to_branch")
    branch_cols = ("from_branch_id", "to_branch_id")
    bidirectional_total = F.sum("members").over(
        Window.partitionBy(least(*branch_cols), greatest(*branch_cols))
    )
    remittance_lost = col("earning") * rounded_rate("from_branch_remittance")
    remittance_gained = col("earning") * rounded_rate("to_branch_remittance")
    return flows.dropna(subset=branch_cols).select(
        *branch_cols,
        "members",
        (col("members") * 2 - bidirectional_total).alias("net_members"),
        remittance_lost.cast(AMOUNT).alias("remittance_lost"),
        remittance_gained.cast(AMOUNT).alias("remittance_gained"),
    )


def _filter_known_recruiters(totals: DataFrame, partners: DataFrame) -> DataFrame:
    with_recruiter = PartnerLookup(partners).look_up(
        totals, "recruiting_organisation_id", "recruiter"
    )
    return with_recruiter.filter("recruiter_id IS NOT NULL")


def top_recruiters(
    spark: SparkSession, data_dir: str, positions: int = 10
) -> DataFrame:
    """Return each year's top recruiters with their share of recruits; ties get the same rank."""
    snapshot = read_snapshot(spark, data_dir)
    first_paid = cohorts.first_paid_dates(snapshot.lines, snapshot.products).dropna()
    counts = (
        cohorts.eligible_members(snapshot.partners)
        .join(first_paid, "member_id")
        .groupBy(F.year("first_paid").alias("year"), "recruiting_organisation_id")
        .agg(F.expr("count(*) AS recruits"))
    )
    columns = ["year", "recruiter_id", "recruiter_name", "recruits"]
    counts = materialize(
        _filter_known_recruiters(counts, snapshot.partners).select(columns)
    )

    # Rank the distinct counts to avoid sorting all of a year's recruiters in one task: n recruits
    # give fewer than sqrt(2n) distinct counts. At most `positions` rows per year are broadcast.
    count_histogram = counts.groupBy("year", "recruits").agg(F.expr("count(*) AS tied"))
    top_counts = count_histogram.selectExpr(
        "year",
        "recruits",
        "int(sum(tied) OVER (PARTITION BY year ORDER BY recruits DESC) - tied + 1) AS position",
        "recruits / sum(recruits * tied) OVER (PARTITION BY year) AS share",
    ).filter(col("position") <= positions)
    ranked = counts.join(broadcast(top_counts), ["year", "recruits"])
    return ranked.select(*columns, "position", "share")


def recruitment_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fees received per euro of bonus, by recruiter and cohort year."""
    snapshot = read_snapshot(spark, data_dir)
    member_payments = cohorts.aggregate_per_member(
        cohorts.paid_lines(snapshot.lines, snapshot.products).filter(
            "date_from IS NOT NULL"
        ),
        F.expr("year(min(date_from)) AS first_year"),
        F.expr("year(max(date_from)) AS last_year"),
        F.expr("sum(member_price) AS fees"),
    )
    totals = (
        cohorts.as_members(snapshot.partners)
        .join(member_payments, "member_id")
        .groupBy("recruiting_organisation_id", "first_year")
        .agg(
            F.expr("count(*) AS recruits"),
            F.expr("count_if(last_year > first_year) AS stayed"),
            sum_or_zero("fees", CENTS).alias("fees"),
        )
    )
    bonus_cost = (col("recruits") * rounded_rate("recruiter_bonus")).cast(AMOUNT)
    return (
        _filter_known_recruiters(totals, snapshot.partners)
        .withColumn("bonus_cost", bonus_cost)
        .select(
            "recruiter_id", "first_year", "recruits", "stayed", "bonus_cost", "fees"
        )
        .withColumn("payback", F.expr("try_divide(double(fees), double(bonus_cost))"))
    )


def organisation_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's ancestors, flagging dangling parent references and cycles."""
    partners = read_table(spark, data_dir, "partners")
    organisations = partners.filter("organisation_type_id IS NOT NULL").selectExpr(
        "id AS org_id"
    )
    return find_ancestors(organisations, partners)


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Roll up branch totals to every ancestor in the hierarchy, such as provinces."""
    snapshot = read_snapshot(spark, data_dir)
    branch_totals = materialize(
        ledger_groups(snapshot, [Run(Period.of(year, period))])
        .filter(col("branch_id") != NO_ORGANISATION)
        .groupBy(col("branch_id").alias("org_id"))
        .agg(
            F.sum("members").alias("members"),
            _sum_rate_where("branch_rate").alias("remittance"),
        )
    )
    return (
        find_ancestors(branch_totals, snapshot.partners)
        .groupBy("ancestor_id")
        .agg(
            F.expr("sum(members) AS members"),
            F.expr("sum(if(depth = 0, members, 0)) AS direct_members"),
            F.expr("count(*) AS branches"),
            sum_or_zero("remittance").alias("branch_remittance"),
        )
        .withColumnRenamed("ancestor_id", "org_id")
    )
