"""Data quality checks for issues that affect a run. Issues are reported but never corrected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from duesbook.functions import membership
from duesbook.operators import cohorts, matching, validation
from duesbook.operators.intervals import day_intervals, overlapping_intervals
from duesbook.operators.organisations import PartnerLookup, resolve_recruiter
from duesbook.operators.skew import shared
from duesbook.period import DECEMBER, REPORT_YEAR, Period
from duesbook.plans.members import paid_membership_lines
from duesbook.rules import DEFAULT_COUNTING_RULES
from duesbook.sources.tables import read_snapshot, read_table


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source tables before a run and count the rows that fail each check.

    A missing column, type mismatch or key violation raises ``SourceError`` instead.
    """
    snapshot = read_snapshot(spark, data_dir, check=True)
    reasons = read_table(spark, data_dir, "inactive_reasons", check=True)
    validation.validate_keys(snapshot)
    reports = [
        validation.count_partner_violations(snapshot.partners, reasons),
        validation.count_line_violations(snapshot),
        validation.count_null_violations(
            snapshot.products, "products", "null_flag", "membership_product"
        ),
        validation.count_null_violations(
            reasons, "inactive_reasons", "null_name", "name"
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def inactive_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived partners per reason, to help review which reasons keep a member eligible."""
    reason_counts = (
        read_table(spark, data_dir, "partners")
        .filter("NOT active")
        .groupBy(F.expr(membership.ARCHIVE_REASON).alias("id"))
        .agg(F.expr("count(*) AS partners"))
    )
    known_reasons = read_table(spark, data_dir, "inactive_reasons").withColumn(
        "listed", lit(True)
    )
    return known_reasons.join(reason_counts, "id", "full").select(
        col("id").alias("reason_id"),
        "name",
        F.expr("listed IS NOT NULL AS listed"),
        F.expr("coalesce(partners, 0) AS partners"),
        col("id").isin(*DEFAULT_COUNTING_RULES.accepted_reasons).alias("accepted"),
    )


def membership_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored membership dates that differ from the lines; the tenure check uses stored dates."""
    snapshot = read_snapshot(spark, data_dir)
    date_aggs = {
        "membership_start": F.min(when(membership.is_paid(), col("date_from"))),
        "membership_stop": F.max(when(membership.is_paid(), col("date_to"))),
        "membership_end": F.max("date_to"),
        "membership_cancel": F.max("date_cancel"),
    }
    derived_dates = cohorts.aggregate_per_member(
        cohorts.membership_product_lines(snapshot.lines, snapshot.products),
        *(expr.alias(f"derived_{field}") for field, expr in date_aggs.items()),
    )
    stack_args = ", ".join(
        f"'{field}', {field}, derived_{field}" for field in date_aggs
    )
    return (
        cohorts.as_members(snapshot.partners)
        .join(derived_dates, "member_id", "left")
        .selectExpr(
            "member_id",
            f"stack({len(date_aggs)}, {stack_args}) AS (field, stored_date, derived_date)",
        )
        .filter("stored_date IS DISTINCT FROM derived_date")
        .withColumn("days_off", datediff("stored_date", "derived_date"))
    )


def overlapping_paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: paid lines with overlapping date ranges for the same partner."""
    lines = paid_membership_lines(spark, data_dir)
    return overlapping_intervals(
        day_intervals(lines), "partner", identity="id"
    ).selectExpr(
        "id AS line_id",
        "partner",
        "date_from",
        "date_to",
        "others AS other_lines",
        "int(shared) AS shared_days",
    )


def namesake_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organisations with the same normalized name. Exact name matches share a bonus."""
    partners = read_table(spark, data_dir, "partners")
    recruiter_ids = (
        partners.selectExpr("recruiting_organisation_id AS id").dropna().distinct()
    )
    recruiting_persons = partners.filter(membership.is_person()).join(
        recruiter_ids, "id", "left_semi"
    )
    organisations = partners.filter(~membership.is_person()).unionByName(
        recruiting_persons
    )
    org_names = organisations.filter("name IS NOT NULL").selectExpr(
        "id AS org_id", "name AS org_name"
    )
    return matching.namesakes(org_names)


def similar_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: persons with the same postcode and names within edit distance 1."""
    return matching.find_similar_pairs(
        matching.normalize_persons(read_table(spark, data_dir, "partners"))
    )


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate persons into connected components, matching on email or name and postcode."""
    partners = read_table(spark, data_dir, "partners")
    return matching.cluster_persons(matching.normalize_persons(partners))


def repeat_recruit_bonuses(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Find bonuses for recruits who appear to be former members registered under a new record."""
    bounds = Period.of(year, period)
    snapshot = read_snapshot(spark, data_dir)
    extra_cols = [
        "recruiting_organisation_id",
        membership.is_eligible().alias("eligible"),
    ]
    paying_members = shared(
        matching.normalize_persons(snapshot.partners, extra_cols).join(
            cohorts.first_paid_dates(snapshot.lines, snapshot.products), "member_id"
        )
    )
    prior_members = paying_members.filter(col("first_paid") < bounds.year_start)
    new_members = paying_members.filter(
        col("eligible") & membership.in_new_member_window("first_paid", bounds)
    )
    recruits_with_bonus = (
        resolve_recruiter(new_members, PartnerLookup(snapshot.partners))
        .filter("bonus_rate > 0")
        .select("member_id", "recruiter_id", "bonus_rate", *matching.MATCHED_COLUMNS)
    )
    return matching.find_earlier_matches(recruits_with_bonus, prior_members)
