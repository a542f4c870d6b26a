"""Approximate metrics from sketches whose size is fixed regardless of member count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    theta_sketch_agg,
)

from duesbook.operators import coverage, payments
from duesbook.operators.cohorts import as_members, paid_lines
from duesbook.operators.organisations import PartnerLookup, resolve_branch
from duesbook.period import REPORT_YEAR
from duesbook.plans.members import paid_membership_lines
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_snapshot, read_table

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

# Maximum quantile rank error, as a fraction of the row count.
RANK_ERROR = 0.0005


def approx_members_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct paying members by year.

    Returns rows per branch, plus totals with a null ``branch_id``. Yearly ``line_count`` is exact.
    """
    snapshot = read_snapshot(spark, data_dir)
    yearly_counts = (
        paid_lines(snapshot.lines, snapshot.products)
        .filter("date_from IS NOT NULL")
        .groupBy(col("partner").alias("member_id"), F.year("date_from").alias("year"))
        .agg(expr("count(*) AS line_count"))
    )
    branches = resolve_branch(
        as_members(snapshot.partners), PartnerLookup(snapshot.partners)
    )
    sketches = (
        yearly_counts.join(branches.select("member_id", "branch_id"), "member_id")
        .groupingSets([("branch_id", "year"), ("year",)], "branch_id", "year")
        .agg(
            hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"),
            F.sum("line_count").alias("line_count"),
        )
    )
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("branch_id").orderBy("year")
    )
    return sketches.select(
        "branch_id",
        "year",
        hll_sketch_estimate(running_sketch).alias("members"),
        "line_count",
    )


def approx_year_overlap(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate member union and intersection sizes per pair of years to measure long-term churn.

    Shuffles only one sketch per year and task, never the member rows.
    """
    sketches = materialize(
        paid_membership_lines(spark, data_dir)
        .filter("partner IS NOT NULL")
        .select("partner", explode(coverage.covered_years(year)).alias("year"))
        .groupBy("year")
        .agg(theta_sketch_agg("partner", SKETCH_BITS).alias("sketch"))
    )
    later_years = coverage.years_between("year + 1", str(year))
    year_pairs = sketches.selectExpr(
        "year AS year_a", "sketch AS a", f"explode({later_years}) AS year_b"
    )
    return (
        year_pairs.join(sketches.selectExpr("year AS year_b", "sketch AS b"), "year_b")
        .selectExpr(
            "year_a",
            "year_b",
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS either_year",
            "theta_sketch_estimate(theta_intersection(a, b)) AS both_years",
        )
        .withColumn("both_years", least("both_years", "either_year"))
    )


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days from a paid line's start to reconciliation by product and year."""
    reconciliations = payments.last_reconciliations(
        read_table(spark, data_dir, "move_lines")
    )
    lines = paid_membership_lines(spark, data_dir).filter("date_from IS NOT NULL")
    delay_days = datediff("last_rec_date", "date_from")
    return (
        payments.as_billed_lines(lines)
        .join(reconciliations, "line_id")
        .groupBy("membership_id", F.year("date_from").alias("year"))
        .agg(
            expr("count(*) AS line_count"),
            percentile_approx(
                delay_days, [0.5, 0.9, 0.99], round(1 / RANK_ERROR)
            ).alias("days"),
        )
        .selectExpr("*", "days[0] AS p50", "days[1] AS p90", "days[2] AS p99")
        .drop("days")
    )
