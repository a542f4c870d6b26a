"""Test that sharding produces exact shard sizes and a uniformly random row permutation."""

import zlib
from collections import Counter
from math import comb, prod

import numpy as np
import pytest

from duesbook.llm import jobs, sharding
from duesbook.llm.sharding import (
    assign_chunk_rows,
    draw_hypergeometric,
    sample_allocation_row,
    shuffle_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_by_key, rows_of


def expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def chi_square(observed, probabilities):
    draws = observed.total()
    return sum(
        (observed[outcome] - draws * p) ** 2 / (draws * p)
        for outcome, p in probabilities.items()
    )


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(7)
    group_sizes = np.array([2, 0, 3, 4])
    observed = Counter(
        tuple(draw_hypergeometric(rng, group_sizes, 4)) for _ in range(6000)
    )
    probabilities = {
        outcome: prod(map(comb, group_sizes, outcome)) / comb(9, 4)
        for outcome in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert chi_square(observed, probabilities) < 30


def test_separately_sampled_allocation_rows_match_marginal_totals_at_scale():
    chunk_sizes = np.array([3 * 10**10, 0, 1, 7 * 10**10, 12345, 10**11])
    partition_sizes = np.array([chunk_sizes.sum() - 5 * 10**10, 0, *[10**10] * 5])
    matrix = np.array(
        [
            sample_allocation_row(chunk_sizes, partition_sizes, chunk, seed=3)
            for chunk in range(len(chunk_sizes))
        ]
    )
    assert matrix.min() >= 0
    assert list(matrix.sum(axis=1)) == list(chunk_sizes) and list(
        matrix.sum(axis=0)
    ) == list(partition_sizes)


def test_all_permutations_are_equally_likely():
    chunk_sizes = np.array([1, 2, 1])
    partition_sizes = np.array([2, 2])
    observed = Counter()
    for seed in range(2400):
        partition_ids, sort_keys = np.hstack(
            [
                assign_chunk_rows(chunk_sizes, partition_sizes, chunk, seed)
                for chunk in range(3)
            ]
        )
        observed[tuple(np.lexsort((sort_keys, partition_ids)))] += 1
    assert (
        len(observed) == 24
        and chi_square(observed, dict.fromkeys(observed, 1 / 24)) < 50
    )


def test_sample_documents_are_shuffled_intact_into_balanced_shards(spark, medium_dir):
    result_df = jobs.shuffled_shards(spark, medium_dir)
    texts = read_column_by_id(medium_dir, "documents", "text")
    assert sorted(rows_of(result_df, "shard", "slot")) == expected_shard_positions(
        len(texts), 8
    )
    assert collect_by_key(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }
    correlations = np.corrcoef(
        rows_of(result_df, "doc_id", "shard", "slot"), rowvar=False
    )
    assert abs(correlations[0, 1:]).max() < 0.1


@pytest.mark.parametrize("count", [0, 3, 100])
def test_assigns_unique_positions_to_edge_case_and_duplicate_rows(spark, count):
    rows = [
        (None, None),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(100_000)]),
        *[(5, "again")] * 99,
    ][:count]
    docs_df = create_df(spark, rows, "doc_id long, text string")
    shuffled_df = shuffle_rows(
        with_conflicting_columns(docs_df, "SLOT", "part", "_metadata"), 7
    )
    assert shuffled_df.columns == [
        "doc_id",
        "text",
        "part",
        "_metadata",
        "shard",
        "slot",
    ]
    assert Counter(rows_of(shuffled_df, "doc_id", "text")) == Counter(rows)
    assert sorted(rows_of(shuffled_df, "shard", "slot")) == expected_shard_positions(
        count, 7
    )


def test_shuffle_depends_on_seed_but_not_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_CHUNK_ROWS", 700)
    path = str(tmp_path / "numbers")
    session = spark.newSession()
    spark.range(6001, numPartitions=2).write.option("parquet.block.size", 2048).parquet(
        path
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    baseline, with_small_splits, reseeded = (
        collect_by_key(
            sharding.shuffle_table(read_session, path, 3, seed), "id", "shard", "slot"
        )
        for read_session, seed in [(spark, 0), (session, 0), (spark, 1)]
    )
    assert baseline == with_small_splits != reseeded
    assert sorted(baseline.values()) == expected_shard_positions(6001, 3)
