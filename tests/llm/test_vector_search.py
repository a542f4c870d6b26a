"""Test block-max and HNSW vector search against brute-force k-NN."""

import numpy as np
import pyarrow as pa
import pytest

from duesbook.llm import jobs
from duesbook.llm.block_max import (
    BlockMaxShard,
    build_block_index,
    quantize,
    search_block_index,
)
from duesbook.llm.hnsw import build_graph_index, search_graph_index
from tests.llm.corpus import read_column_by_id, create_df, with_conflicting_columns
from tests.tables import rows_of

INTEGERS = "vec_id long, weights array<long>"
FLOATS = "vec_id long, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def cosine(a, b):
    return product(a, b) / (product(a, a) * product(b, b)) ** 0.5


def brute_force_knn(vectors, query_ids, k, similarity_fn):
    results = []
    for query_id in sorted(query_ids):
        scored = [
            (-similarity_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def recall(actual, expected):
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


@pytest.mark.parametrize("largest", [1, 40, 10**9])
def test_block_search_is_exact_across_shards_with_ties_and_large_weights(
    spark, largest
):
    weights = np.random.default_rng(1).integers(-largest, largest + 1, (400, 4))
    vectors = dict(enumerate(weights.tolist(), start=-100))
    vectors_df = create_df(spark, vectors.items(), INTEGERS)
    index_df = build_block_index(vectors_df, block_rows=3, shard_rows=150)
    result_df = search_block_index(
        index_df, vectors_df.filter("vec_id % 10 = 0"), 7, queries_per_task=25
    )
    assert sorted(rows_of(result_df)) == brute_force_knn(
        vectors, range(-100, 300, 10), 7, product
    )


def test_block_search_prunes_blocks_that_cannot_improve_top_k(spark):
    topics = np.repeat(np.eye(20, dtype=int) * 50, 100, axis=0)
    noise = np.random.default_rng(2).integers(3, size=topics.shape)
    vectors = dict(enumerate((topics + noise).tolist()))
    shard = BlockMaxShard(
        build_block_index(create_df(spark, vectors.items(), INTEGERS)).toArrow()
    )
    _, neighbour_ids, _ = shard.search(
        pa.table({"id": [555], "vector": [vectors[555]]}), 10
    )
    assert list(neighbour_ids) == [
        row[2] for row in brute_force_knn(vectors, [555], 10, product)
    ]
    assert shard.blocks_scored <= 7


def test_block_search_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, 0], 5: [-1, -1, 9], 6: [2, 2]}
    ignored_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (9, [2**62, 0]),
        (1, [1, 2]),
        (6, [1, 5]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, [*valid_vectors.items(), *ignored_rows], INTEGERS),
        "id",
        "shard",
        "score",
    )
    result_df = search_block_index(build_block_index(vectors_df), vectors_df, 20)
    assert sorted(rows_of(result_df)) == brute_force_knn(
        valid_vectors, valid_vectors, 20, product
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors_df = create_df(
        spark, [(1, [0.5, -0.001, 0.0155, NAN, -INFINITY, None]), (2, None)], FLOATS
    )
    assert rows_of(vectors_df, quantize("embedding", 64)) == [
        ([32, -1, 0, None, None, None],),
        (None,),
    ]


@pytest.mark.parametrize(
    ("build", "search", "schema"),
    [
        (build_block_index, search_block_index, INTEGERS),
        (build_graph_index, search_graph_index, FLOATS),
    ],
)
def test_search_returns_no_rows_without_candidates_or_queries(
    spark, build, search, schema
):
    empty_df = create_df(spark, [], schema)
    single_row_df = create_df(spark, [(1, [1, 2])], schema)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(build(vectors_df), queries_df, 5).isEmpty()


def test_graph_search_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    vectors = read_column_by_id(large_dir, "embeddings", "embedding")
    actual = rows_of(jobs.nearest_neighbours(spark, large_dir))
    expected = brute_force_knn(vectors, [i for i in vectors if i % 50 == 0], 5, cosine)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_graph_search_handles_exact_and_near_duplicate_clusters_across_shards(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 24))
    points[0::3] = points[0]
    points[1::3] = points[1] + rng.normal(scale=0.05, size=(1000, 24))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, vectors.items(), FLOATS)
    index_df = build_graph_index(vectors_df, shard_rows=1000)
    assert sorted(i for [ids] in rows_of(index_df, "ids") for i in ids) == list(vectors)
    assert all(len(sizes) > 1 for [sizes] in rows_of(index_df, "layer_sizes"))

    queries_df = vectors_df.filter("vec_id % 50 = 0")
    actual = rows_of(search_graph_index(index_df, queries_df, 5, queries_per_task=40))
    assert (
        recall(actual, brute_force_knn(vectors, range(0, 3000, 50), 5, cosine)) >= 0.95
    )
    assert [row[2] for row in sorted(actual) if row[0] == 150] == [0, 3, 6, 9, 12]


def test_graph_search_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [3.0],
        3: [-1.0, -1.0, 9.0],
        4: [2.0, 2.5],
        5: [2.0, 2.5],
    }
    ignored_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [0.0, -0.0]),
        (9, []),
    ]
    ignored_rows += [(10, [NAN, 1.0]), (11, [INFINITY, 1.0]), (1, [1.0, 2.0])]
    vectors_df = with_conflicting_columns(
        create_df(spark, [*valid_vectors.items(), *ignored_rows], FLOATS),
        "id",
        "vector",
        "rank",
    )
    actual = sorted(
        rows_of(search_graph_index(build_graph_index(vectors_df), vectors_df, 9))
    )
    assert actual == [
        pytest.approx(row)
        for row in brute_force_knn(valid_vectors, valid_vectors, 9, cosine)
    ]
