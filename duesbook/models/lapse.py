"""Predict member churn: which members will not renew."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from duesbook.functions.membership import is_paid, starts_by
from duesbook.operators import coverage
from duesbook.operators.cohorts import as_members
from duesbook.operators.skew import broadcast_lookup
from duesbook.period import REPORT_YEAR, Period
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import Snapshot, read_snapshot

# Member features, all treated as categorical so that the model can capture nonlinear effects.
TRAITS = {
    "tenure": "least(years_covered, 8)",
    "recruited_tenure": "if(recruiting_organisation_id IS NULL, 0, least(years_covered, 3))",
    "returned": "years_covered > 1 AND NOT array_contains(years, year - 1)",
    "prepaid": "array_max(known.covered_until) > year",
    "product": "element_at(array_compact(known.latest_product), -1)",
    "purchases": "least(aggregate(known.other_products, 0L, (a, b) -> a + b), 3)",
    "arrears": "least(aggregate(known.unpaid_lines, 0L, (a, b) -> a + b), 2)",
}

# Pseudocount added to each profile's lapses and renewals, so the model can fit sparse history.
PRIOR_WEIGHT = 0.01


def lapse_risk(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the previous year's members with their predicted lapse risk and actual outcome.

    A logistic regression is trained on lapses from all earlier years. Features are computed as of
    each year's renewal cutoff to prevent target leakage.
    """
    scored_year = year - 1
    snapshot = read_snapshot(spark, data_dir)
    examples = materialize(build_member_features(snapshot, scored_year))
    members = examples.filter(col("year") == scored_year)
    log_odds = lit(0.0) if members.isEmpty() else _fit_log_odds(examples, scored_year)
    risk = 1 / (1 + exp(-log_odds))
    return members.select("member_id", "years_covered", "lapsed", risk.alias("risk"))


def build_member_features(snapshot: Snapshot, last_year: int) -> DataFrame:
    """Build ``TRAITS`` and the ``lapsed`` label per member and covered year up to ``last_year``."""
    year_range = coverage.years_between(
        "r.known_in", f"least(nvl(r.covered_until, 0), {last_year + 1})"
    )
    covered_years = (
        f"array_distinct(flatten(array_compact(transform(records, r -> {year_range}))))"
    )
    return (
        as_members(snapshot.partners)
        .join(_yearly_records(snapshot, last_year + 1), "member_id")
        .withColumn("years", sort_array(F.expr(covered_years)))
        .selectExpr("*", "posexplode(years) AS (years_before, year)")
        .filter(col("year") <= last_year)
        .withColumn("years_covered", col("years_before") + 1)
        .withColumn("known", F.expr("filter(records, r -> r.known_in <= year)"))
        .selectExpr(
            "member_id",
            "year",
            "years_covered",
            "NOT array_contains(years, year + 1) AS lapsed",
            *(
                f"concat('{feature}=', {expr}) AS {feature}"
                for feature, expr in TRAITS.items()
            ),
        )
    )


def _yearly_records(snapshot: Snapshot, last_year: int) -> DataFrame:
    """Aggregate each member's lines by year in a single scan.

    A line belongs to the first year whose renewal cutoff is on or after its start date. The size
    of ``records`` is bounded by the number of years, not the number of lines.
    """
    product_flags = snapshot.products.selectExpr(
        "id AS membership_id", "membership_product"
    )
    started_lines = snapshot.lines.filter(
        starts_by(Period.of(last_year).renewal_cutoff)
    )
    renewal_filter = "FILTER (WHERE paid AND membership_product)"
    # Pack start date and product into one number: only fixed-width values aggregate without a sort.
    ordering_key = "shiftleft(bigint(unix_date(date_from)), 32) + hash(membership_id)"
    aggregations = {
        "covered_until": f"max({coverage.LAST_COVERED_YEAR}) {renewal_filter}",
        "latest_product": f"max_by(membership_id, {ordering_key}) {renewal_filter}",
        "other_products": "count_if(membership_product IS NOT TRUE)",
        "unpaid_lines": "count_if(membership_product AND paid IS NOT TRUE)",
    }
    return (
        started_lines.filter("partner IS NOT NULL")
        .join(broadcast_lookup(product_flags), "membership_id", "left")
        .withColumn("paid", is_paid())
        .groupBy(
            F.expr("partner AS member_id"),
            F.expr(f"{coverage.FIRST_COVERED_YEAR} known_in"),
        )
        .agg(*(F.expr(expr).alias(name) for name, expr in aggregations.items()))
        .groupBy("member_id")
        .agg(
            sort_array(collect_list(struct("known_in", *aggregations))).alias("records")
        )
    )


def _fit_log_odds(examples: DataFrame, before_year: int) -> Column:
    """Fit on years before ``before_year`` and return the log-odds as a sum of feature coefficients.

    Examples are pre-aggregated by feature combination, so the optimizer never iterates over
    individual members.
    """
    outcome_counts = materialize(
        examples.groupBy(*TRAITS).agg(
            F.expr(f"count_if(year < {before_year} AND lapsed) AS lapses"),
            F.expr(f"count_if(year < {before_year} AND NOT lapsed) AS renewals"),
        )
    )
    training_df = outcome_counts.selectExpr(
        f"array({', '.join(TRAITS)}) AS traits",
        "stack(2, 1D, lapses, 0D, renewals) AS (label, members)",
    ).withColumn("weight", col("members") + PRIOR_WEIGHT)
    encoder = CountVectorizer(inputCol="traits", outputCol="features").fit(training_df)
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=50, tol=1e-4
    )
    model = estimator.fit(encoder.transform(training_df))
    # Round so that scores do not depend on task completion order.
    coefficients = model.coefficients.toArray().round(4)
    coef_map = map_from_arrays(lit(encoder.vocabulary), lit(coefficients))
    return sum(
        (coef_map[col(feature)] for feature in TRAITS), lit(round(model.intercept, 4))
    )
