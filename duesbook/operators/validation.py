"""Source data quality checks: invalid primary keys fail the run, other violations are counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, expr, isnull

from duesbook.functions.money import rate_out_of_range
from duesbook.operators.skew import broadcast_lookup, shared, skew_join
from duesbook.rules import BRANCH_TYPE, NO_ORGANISATION
from duesbook.sources.tables import Snapshot, SourceError

_PARTNER_LINKS = (
    "department_id, department_choice_id, recruiting_organisation_id, partner_up_id"
)


def validate_keys(snapshot: Snapshot) -> None:
    """Raise ``SourceError`` on a null or duplicate partner or product id, or a reserved partner id."""
    keys = snapshot.partners.selectExpr("'partners' AS source", "id").unionByName(
        snapshot.products.selectExpr("'products' AS source", "id")
    )
    violation_expr = f"""CASE WHEN id IS NULL THEN 'is null'
        WHEN count(*) > 1 THEN concat(id, ' is repeated')
        WHEN id = {NO_ORGANISATION} AND source = 'partners' THEN concat(id, ' is reserved') END"""
    checked_keys = keys.groupBy("source", "id").agg(expr(f"{violation_expr} AS fault"))
    first_violation = (
        checked_keys.filter("fault IS NOT NULL").orderBy("source", "id").first()
    )
    if first_violation:
        raise SourceError(f"Table {first_violation.source}: id {first_violation.fault}")


def _build_check_report(
    df: DataFrame, table: str, row_count_expr: str, **failure_counts: Column
) -> DataFrame:
    """Return one row per check with its count of failing rows, using a single aggregation."""
    totals = df.agg(
        expr(f"coalesce({row_count_expr}, 0) AS rows_checked"),
        *(count.alias(check) for check, count in failure_counts.items()),
    )
    stack_args = ", ".join(
        f"'{check}', coalesce({check}, 0)" for check in failure_counts
    )
    return totals.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(failure_counts)}, {stack_args}) AS (check_name, rows_failed)",
        "rows_checked",
    ).select("table_name", "check_name", "rows_checked", "rows_failed")


def count_partner_violations(partners: DataFrame, reasons: DataFrame) -> DataFrame:
    """Count partners with a missing status or rate, a dangling foreign key or an out-of-range rate."""
    references = partners.selectExpr(
        "id", f"explode(array({_PARTNER_LINKS})) AS link"
    ).dropna()
    partner_ids = partners.selectExpr("id AS link")
    unmatched_ids = (
        references.select("link").distinct().join(partner_ids, "link", "left_anti")
    )
    dangling_refs = skew_join(
        references, shared(unmatched_ids), ["link"], "left_semi", spread_by=["id"]
    )
    known_reasons = reasons.selectExpr("id AS inactive_id", "true AS listed")
    return _build_check_report(
        partners.join(broadcast_lookup(known_reasons), "inactive_id", "left"),
        "partners",
        "count(*)",
        null_active=expr("count_if(active IS NULL)"),
        unknown_reason=expr("count_if(inactive_id <> 0 AND listed IS NULL)"),
        unknown_organisation=dangling_refs.select(count_distinct("id")).scalar(),
        branch_without_rate=expr(
            f"count_if(organisation_type_id = {BRANCH_TYPE} AND remittance_exist_member IS NULL)"
        ),
        rate_out_of_range=count_if(
            rate_out_of_range("remittance_exist_member")
            | rate_out_of_range("remittance_new_member")
        ),
    )


def count_line_violations(snapshot: Snapshot) -> DataFrame:
    """Count duplicate lines and lines with a dangling foreign key or invalid dates."""
    products = snapshot.products.selectExpr(
        "id AS membership_id", "true AS product_found"
    )
    distinct_lines = snapshot.lines.groupBy(
        "partner", "membership_id", "state", "date_from", "date_to"
    ).agg(expr("count(*) AS copies"))
    count_exprs = {
        "no_product": "sum(copies) FILTER (WHERE product_found IS NULL)",
        "null_date": "sum(copies) FILTER (WHERE date_from IS NULL OR date_to IS NULL)",
        "reversed_dates": "sum(copies) FILTER (WHERE date_to < date_from)",
        "repeated_line": "sum(copies - 1)",
    }
    counts_by_partner = (
        distinct_lines.join(broadcast_lookup(products), "membership_id", "left")
        .groupBy("partner")
        .agg(
            expr("sum(copies) AS lines"),
            *(expr(f"{count} AS {check}") for check, count in count_exprs.items()),
        )
    )
    partners = snapshot.partners.selectExpr("id AS partner", "true AS partner_found")
    return _build_check_report(
        counts_by_partner.join(partners, "partner", "left"),
        "membership_lines",
        "sum(lines)",
        no_partner=expr("sum(lines) FILTER (WHERE partner_found IS NULL)"),
        **{check: F.sum(check) for check in count_exprs},
    )


def count_null_violations(
    df: DataFrame, table: str, check: str, column: str
) -> DataFrame:
    """Count the rows where ``column`` is null."""
    return _build_check_report(
        df, table, "count(*)", **{check: count_if(isnull(column))}
    )
