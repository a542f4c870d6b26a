"""Find the remaining match candidates in large buckets after comparing all members to the centre.

Documents that share a long passage or a template collide in every tree without being near
duplicates. When each set's shingles are sorted rarest first, with the centre's shingles last,
similar sets have overlapping prefixes (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
A pair's first shared shingle determines the bucket in which it is compared:

* A rare shingle: a small bucket of the members that contain it.
* A common shingle not in the centre: a new large bucket of the members that contain it. The pair
  shares no rare shingle, so only members with very few rare shingles qualify.
* A shingle in the centre: the remainder of the original bucket. The pair shares no shingle outside
  the centre, so only members with very few such shingles qualify.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, xxhash64

from duesbook.llm.frames import split_by_bloom_filter
from duesbook.operators.skew import HotKeys, skew_join
from duesbook.sources.scratch import materialize

_MEMBER_COLUMNS = ("family", "id", "settled", "n_shingles")
_ASSIGNMENT_COLUMNS = ("id", "n_shingles", "n_rare", "passive")


def split_large_buckets(
    members: DataFrame, threshold: Fraction, max_rare_freq: int
) -> DataFrame:
    """Split large buckets into smaller ones using prefix filtering.

    The output columns are ``family`` (the bucket id), ``id``, ``n_shingles``, ``n_rare`` and
    ``passive``. Any two similar members of an input bucket that are not both ``settled`` share an
    output bucket in which they are not both ``passive``.

    Args:
        members: ``family``, ``id``, ``settled``, ``n_shingles`` and ``own`` (the member's shingles
            that are not in the centre). Excludes the centres themselves.
        max_rare_freq: a shingle is rare if it is not in the centre and occurs in at most this many
            members.
    """
    overlap = _compute_shingle_overlap(members, threshold, max_rare_freq).drop(
        "settled", "n_shingles"
    )
    member_stats = materialize(
        members.selectExpr(*_MEMBER_COLUMNS, "size(own) AS n_own")
        .join(overlap, ["family", "id"], "left")
        .selectExpr("*", "n_own - nvl(n_common, 0) AS n_rare", "settled AS passive")
    )
    rare_buckets = member_stats.selectExpr(
        "explode(rare_families) AS family", *_ASSIGNMENT_COLUMNS
    )
    candidates = materialize(
        _filter_matchable_members(member_stats, "n_rare", threshold)
    )
    common_buckets = candidates.selectExpr(
        "explode(common_families) AS family", *_ASSIGNMENT_COLUMNS
    )
    centre_buckets = _filter_matchable_members(candidates, "n_own", threshold).select(
        "family", *_ASSIGNMENT_COLUMNS
    )
    return rare_buckets.unionByName(common_buckets).unionByName(centre_buckets)


def _compute_shingle_overlap(
    members: DataFrame, threshold: Fraction, max_rare_freq: int
) -> DataFrame:
    """Count each member's common ``own`` shingles and collect the bucket ids for its prefix."""
    shingles = members.selectExpr(
        *_MEMBER_COLUMNS, "size(own) AS n_own", "own"
    ).selectExpr(*_MEMBER_COLUMNS, "n_own", "explode(own) AS shingle")
    shingles = shingles.withColumn("shingle", xxhash64("family", "shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            *map(
                expr,
                ("count(*) holders", "min(id) least_id", "every(settled) all_settled"),
            )
        )
        .filter("holders > 1")
    )
    candidates, _ = split_by_bloom_filter(shingles, shared_shingles, "shingle")
    hot_keys = HotKeys(shared_shingles, ["shingle"], weight="holders")
    frequency_window = Window.partitionBy("family", "id").orderBy(
        desc("holders"), "least_id", "shingle"
    )
    # A shingle is in the prefix if it and the shingles after it can still meet the threshold.
    in_prefix = f"(n_shingles - rarer) * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    bucket_expr = f"if({in_prefix} AND NOT all_settled, xxhash64(family, least_id, is_rare), NULL)"
    return (
        skew_join(
            candidates,
            shared_shingles,
            ["shingle"],
            "inner",
            spread_by=["id"],
            hot=hot_keys,
        )
        .withColumn("rarer", col("n_own") - row_number().over(frequency_window))
        .withColumn("is_rare", col("holders") <= max_rare_freq)
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            expr("count_if(NOT is_rare) AS n_common"),
            expr(f"collect_set({bucket_expr}) FILTER (WHERE is_rare) AS rare_families"),
            expr(
                f"collect_set({bucket_expr}) FILTER (WHERE NOT is_rare) AS common_families"
            ),
        )
    )


def _filter_matchable_members(
    members: DataFrame, unshared_column: str, threshold: Fraction
) -> DataFrame:
    """Keep members that can meet the threshold without the shingles counted in ``unshared_column``.

    ``reach`` is the largest set size a member can match using its remaining shingles. In every
    relevant pair, at least one member is unsettled and the smaller one is ``lean``
    (``n_shingles <= reach``). The smaller of these two groups, lean or unsettled, is compared with
    all other members, which are marked ``passive``.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_overlap = f"(n_shingles - {unshared_column})"
    candidates = (
        members.filter(f"{max_overlap} * {denominator} >= n_shingles * {numerator}")
        .selectExpr(
            "*",
            f"{max_overlap} * {numerator + denominator} DIV {numerator} - n_shingles AS reach",
        )
        .selectExpr("*", "n_shingles <= reach AS lean")
    )
    agg_exprs = (
        "count(*) AS size",
        "count_if(lean) < count_if(NOT settled) AS few_lean",
        "min(n_shingles) AS smallest",
        "max(reach) AS furthest",
        "min(n_shingles) FILTER (WHERE NOT settled) AS smallest_unsettled",
        "max(reach) FILTER (WHERE NOT settled) AS furthest_unsettled",
    )
    bucket_stats = materialize(candidates.groupBy("family").agg(*map(expr, agg_exprs)))
    hot_keys = HotKeys(bucket_stats, ["family"], weight="size")
    return (
        skew_join(
            candidates,
            bucket_stats,
            ["family"],
            "inner",
            spread_by=["id"],
            hot=hot_keys,
        )
        .filter("reach >= if(settled, smallest_unsettled, smallest)")
        .filter("n_shingles <= if(settled, furthest_unsettled, furthest)")
        .withColumn("passive", expr("if(few_lean, NOT lean, settled)"))
        .select(members.columns)
    )
