"""Legacy umbrella and rate resolution, using manually maintained mappings instead of parent ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duesbook.functions.money import RATE
from duesbook.operators.skew import broadcast_lookup
from duesbook.rules import NO_UMBRELLA


def map_umbrella_names(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """Set ``umbrella_name`` from the first mapping rule that matches the member.

    A rule matches all members of its branch except those in its optional excluded postcode. A null
    postcode never matches a rule with an exclusion. Each branch's rules are collected into a sorted
    array so the join does not fan out ledger rows or require regrouping them.
    """
    rules_by_branch = mapping.groupBy("branch_id").agg(
        expr(
            "sort_array(collect_set(struct(priority, umbrella_name, excluded_postcode))) AS rules"
        )
    )
    matching_rules = "filter(rules, r -> r.excluded_postcode IS NULL OR r.excluded_postcode <> postcode)"
    umbrella_name = expr(
        f"coalesce(get({matching_rules}, 0).umbrella_name, '{NO_UMBRELLA}')"
    )
    joined_df = ledger.join(broadcast_lookup(rules_by_branch), "branch_id", "left")
    return joined_df.withColumn("umbrella_name", umbrella_name).selectExpr(
        *ledger.columns
    )


def apply_tariff(df: DataFrame, tariff: DataFrame) -> DataFrame:
    """Set ``umbrella_id`` and ``umbrella_rate`` by exact ``umbrella_name`` (null and 0 if unmatched)."""
    rate = expr(f"CAST(coalesce(rate, 0) AS {RATE})")
    joined_df = df.drop("umbrella_id").join(
        broadcast_lookup(tariff), "umbrella_name", "left"
    )
    return joined_df.withColumn("umbrella_rate", rate).drop("rate")
