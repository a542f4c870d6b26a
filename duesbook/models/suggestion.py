"""Suggest a branch for each person, trained on persons with a known branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest

from duesbook.functions.membership import is_person
from duesbook.functions.text import normalize_zip
from duesbook.operators.cohorts import as_members
from duesbook.operators.organisations import PartnerLookup
from duesbook.operators.skew import HotKeys, shared, skew_join
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_table

CLUES = ("postcode", "district", "recruiter")

# Hold out one in every N persons as a test set, so accuracy can be measured from the output.
HOLD_OUT = 5


def branch_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a default branch for every person, primarily for those without one.

    Each feature (postcode, its numeric district, recruiter) yields one candidate: the most frequent
    branch among training rows with the same value. The candidate with the highest confidence is
    selected. Persons with no usable feature fall back to the most frequent branch overall.
    """
    persons = shared(_build_person_features(read_table(spark, data_dir, "partners")))
    candidates = materialize(_fit_branch_candidates(persons.filter("role = 'train'")))

    scored = persons
    for feature in CLUES:
        feature_candidates = candidates.filter(col("clue") == feature).selectExpr(
            f"value AS {feature}", f"proposal AS by_{feature}", "voters"
        )
        hot_keys = HotKeys(feature_candidates, [feature], weight="voters")
        lookup = feature_candidates.drop("voters")
        scored = skew_join(
            scored, lookup, [feature], spread_by=["member_id"], hot=hot_keys
        )
    fallback = candidates.filter("clue = 'none'").select(F.max("proposal")).scalar()
    best_candidate = coalesce(
        greatest(*(f"by_{feature}" for feature in CLUES)), fallback
    )
    return scored.withColumn("best", best_candidate).selectExpr(
        "member_id",
        "role",
        "known_branch_id",
        "best.branch_id AS suggested_branch_id",
        "coalesce(best.confidence, 0) AS confidence",
    )


def _build_person_features(partners: DataFrame) -> DataFrame:
    persons = as_members(partners.filter(is_person()))
    role_expr = f"""CASE WHEN known_branch_id IS NULL THEN 'unassigned'
        WHEN member_id % {HOLD_OUT} = 0 THEN 'test' ELSE 'train' END"""
    return (
        PartnerLookup(partners)
        .look_up(persons, "department_id", "known_branch")
        .withColumn("postcode", normalize_zip("zip"))
        .selectExpr(
            "member_id",
            f"{role_expr} AS role",
            "known_branch_id",
            "postcode",
            "nullif(regexp_replace(postcode, '[^0-9]', ''), '') AS district",
            "string(recruiting_organisation_id) AS recruiter",
        )
    )


def _fit_branch_candidates(train_df: DataFrame) -> DataFrame:
    """Return the most frequent branch and its confidence per feature (``clue``) and ``value``.

    Confidence is the branch's share of rows, smoothed by adding 1 to the denominator, so a single
    observation scores only 0.5.
    """
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in CLUES)
    return (
        train_df.selectExpr(
            "known_branch_id",
            f"stack({len(CLUES) + 1}, {stack_args}, 'none', '') AS (clue, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("clue", "value", "known_branch_id")
        .agg(expr("count(*) AS votes"))
        .groupBy("clue", "value")
        .agg(
            expr("max(votes) / (sum(votes) + 1) AS confidence"),
            expr(
                "min_by(known_branch_id, struct(-votes, known_branch_id)) AS branch_id"
            ),
            expr("sum(votes) AS voters"),
        )
        .selectExpr(
            "clue", "value", "struct(confidence, branch_id) AS proposal", "voters"
        )
    )
