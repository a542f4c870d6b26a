"""Tests for the DataFrame transformations shared by several operators."""

from collections import Counter

import pytest

from duesbook.llm import frames
from tests.tables import collect_by_key, rows_of


@pytest.mark.parametrize(("largest_filter", "most_kept"), [(10**6, 2600), (3, 40_000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, largest_filter, most_kept
):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", largest_filter)
    keys_df = spark.range(0, 40_000, 20)
    candidates, rejected = map(
        rows_of, frames.split_by_bloom_filter(spark.range(40_000), keys_df, "id")
    )
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) <= most_kept
    assert sorted(candidates + rejected) == list(zip(range(40_000)))


def test_bloom_filter_is_applied_before_inner_join(spark_without_broadcasts, capsys):
    keys_df = spark_without_broadcasts.range(10)
    candidates, _ = frames.split_by_bloom_filter(
        spark_without_broadcasts.range(1000), keys_df, "id"
    )
    candidates.join(keys_df, "id").explain()
    plan = capsys.readouterr().out
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_prefix_sum_across_ranges_matches_sequential_sum_per_group(
    spark_without_broadcasts,
):
    df = spark_without_broadcasts.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 50) AS kind",
        "id % 7 AS size",
        "id * 37 % 1000 AS position",
    )
    expected, running_totals = {}, Counter()
    for row in sorted(df.collect(), key=lambda row: (row.position, row.id)):
        expected[row.id] = running_totals[row.kind]
        running_totals[row.kind] += row.size
    result = frames.with_prefix_sum(df, ["kind"], span=1000, weight="size", ties=["id"])
    assert collect_by_key(result, "id", "before") == expected
