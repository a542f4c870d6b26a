"""Data quality checks and sampling for any table of ledger rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    least,
    lit,
    row_number,
    sha2,
)

from duesbook.functions.membership import is_new
from duesbook.functions.money import AMOUNT
from duesbook.operators.skew import salt_bucket_count, deterministic_salt, skew_join
from duesbook.sources.scratch import materialize


def find_duplicate_members(ledger: DataFrame) -> DataFrame:
    """Return rows with a duplicate ``member_id``, e.g. from a table not truncated between runs.

    For a member with n rows, each row is returned n - 1 times, with ``r`` numbered from 2 to n.
    """
    ledger = materialize(ledger)
    duplicates = (
        ledger.groupBy("member_id").agg(expr("count(*) AS copies")).filter("copies > 1")
    )
    duplicate_rows = skew_join(
        ledger, duplicates, ["member_id"], "inner", spread_by=ledger.columns
    )
    return duplicate_rows.selectExpr(
        *ledger.columns, "explode(sequence(2, int(copies))) AS r"
    )


def recruiter_totals(ledger: DataFrame) -> DataFrame:
    """Total the new members and their bonus per recruiter name and rate. Renewals add nothing."""
    return (
        ledger.groupBy("recruiter_name", "bonus_rate")
        .agg(count_if(is_new()).alias("recruited"))
        .withColumn("bonus", expr(f"CAST(recruited * bonus_rate AS {AMOUNT})"))
    )


def draw_stratified_sample(
    ledger: DataFrame, strata: Sequence[str], size: int, seed: str
) -> DataFrame:
    """Sample the ``size`` members with the smallest hashes from each stratum.

    The hash is the SHA-256 digest of the seed followed by the member id, so the sample is
    reproducible. To avoid skew, each stratum is first ranked within salt buckets; only the top rows
    of each bucket are shuffled to a single task.
    """

    def top_n_per_group(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_columns).orderBy("lot"))
        return df.withColumn("draw", rank).filter(col("draw") <= size)

    members = materialize(ledger.select("member_id", *strata))
    digest = sha2(concat(lit(seed), col("member_id").cast("string")), 256)
    salt = deterministic_salt(["member_id"], salt_bucket_count(members))
    sample = top_n_per_group(
        top_n_per_group(members.withColumn("lot", digest), *strata, salt), *strata
    )
    stratum_sizes = members.groupBy(*strata).agg(expr("count(*) AS stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sample.join(stratum_sizes, list(strata)).select(
        "member_id", *strata, "draw", "stratum_size", weight.alias("weight")
    )
