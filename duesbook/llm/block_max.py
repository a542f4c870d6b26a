"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Rows with adjacent ids form a block, which stores their weights (the forward index) and each
term's minimum and maximum. A query visits blocks in descending order of their score upper bound and
stops once the bound falls below its k-th best score. Weights may be negative: for a negative query
weight, the bound uses the term's minimum instead of its maximum.

Pruning is effective when vectors are sparse or adjacent ids have similar vectors. For dense,
uncorrelated vectors the bounds are loose and nearly every block is scored; results are still exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, transform, when

from duesbook.llm.arrays import lengths_to_offsets, pack_lists, to_matrix
from duesbook.llm.vectors import partition_count, search_shards, select_valid_vectors
from duesbook.operators.skew import deterministic_salt, hash_repartition
from duesbook.sources.scratch import materialize

INDEX_SCHEMA = (
    "shard int, block int, ids array<long>, weights array<long>, "
    "maxima array<long>, minima array<long>"
)

# Ids are assigned to shards in ranges of this many blocks to colocate adjacent ids.
_BLOCKS_PER_RANGE = 8
# Top-k thresholds are updated after each wave of 1, 2, 4, ... blocks, capped at this size.
_MAX_WAVE_SIZE = 64
_NO_SCORE = -(2**63) + 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        component = component.cast("double")
        return when(F.abs(component) < float("inf"), floor(component * scale))

    return transform(vector, quantize_component)


def build_block_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "weights",
    block_rows: int = 32,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Build a materialized index of integer vectors with one row per block (``INDEX_SCHEMA``).

    Rows with a null id, vector or component are dropped, as are vectors whose squared norm
    overflows int64. Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors
    are zero-padded. Other columns are ignored.
    """
    vectors = _prepare_integer_vectors(rows, id_column, vector_column)
    ranges = vectors.withColumn(
        "range", expr(f"id DIV {block_rows * _BLOCKS_PER_RANGE}")
    )
    sharded = ranges.withColumn(
        "shard", deterministic_salt(["range"], partition_count(rows, shard_rows))
    )

    def build_blocks(shard):
        shard = shard.sort_by("id")
        weights = to_matrix(shard["vector"])
        starts = np.arange(0, len(shard), block_rows)
        block_offsets = np.append(starts, len(shard))
        num_terms = weights.shape[1]
        extrema_offsets = np.arange(len(block_offsets)) * num_terms
        blocks = {
            "shard": shard["shard"][: len(starts)],
            "block": np.arange(len(starts), dtype=np.int32),
            "ids": pack_lists(shard["id"].to_numpy(), block_offsets),
            "weights": pack_lists(weights, block_offsets * num_terms),
            "maxima": pack_lists(np.maximum.reduceat(weights, starts), extrema_offsets),
            "minima": pack_lists(np.minimum.reduceat(weights, starts), extrema_offsets),
        }
        return pa.table(blocks)

    shards = hash_repartition(sharded, "shard").groupBy("shard")
    return materialize(shards.applyInArrow(build_blocks, INDEX_SCHEMA))


def search_block_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "weights",
    queries_per_task: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Self-matches (same id)
    are excluded, and ties go to the smaller id. A query returns fewer than ``k`` rows if there are
    too few candidates, and none if the index is empty. Queries are validated, deduplicated and
    padded as in ``build_block_index``.
    """
    queries = _prepare_integer_vectors(queries, id_column, vector_column)
    return search_shards(
        index,
        queries,
        lambda rows: partial(BlockMaxShard(rows).search, k=k),
        "long",
        k,
        queries_per_task,
    )


def _prepare_integer_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_valid_vectors(rows, id_column, vector_column, "long")
    return vectors.filter(
        "aggregate(vector, 0D, (total, x) -> total + pow(x, 2)) < pow(2, 63)"
    )


class BlockMaxShard:
    """An index shard loaded in a task. A row's position is its rank by id within the shard."""

    def __init__(self, blocks: pa.Table):
        blocks = blocks.sort_by("block")
        self.ids = blocks["ids"].combine_chunks().flatten().to_numpy()
        self.extremes = np.hstack(
            [to_matrix(blocks["maxima"]), to_matrix(blocks["minima"])]
        )
        self.terms = self.extremes.shape[1] // 2
        self.forward = to_matrix(blocks["weights"]).reshape(len(blocks), -1, self.terms)
        self.blocks_scored = 0

    def search(
        self, queries: pa.Table, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, matched ids and scores for each query's top ``k`` rows."""
        query_ids = queries["id"].to_numpy()
        weights = self._exact_weights(queries)
        weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
        bounds = weights_by_sign @ self.extremes.astype(weights.dtype).T
        bounds = bounds.clip(_NO_SCORE, -_NO_SCORE).astype(np.int64)
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)

        top_k = _TopKBuffer(len(queries), k, nowhere=len(self.ids))
        block_rows, num_visited = self.forward.shape[1], 0
        while True:
            wave = slice(
                num_visited, num_visited + min(num_visited + 1, _MAX_WAVE_SIZE)
            )
            is_candidate = top_k.would_take(
                slice(None), bounds[:, wave], order[:, wave] * block_rows
            )
            if not is_candidate.any():
                break
            query_idx = np.nonzero(is_candidate)[0]
            block_idx = order[:, wave][is_candidate]
            scores = self._score(weights, query_idx, block_idx)
            positions = block_idx[:, None] * block_rows + np.arange(block_rows)
            hits = np.nonzero(
                top_k.would_take(query_idx, scores, positions)
                & (positions < len(self.ids))
            )
            query_idx = query_idx[hits[0]]
            scores = scores[hits]
            positions = positions[hits]
            not_self = self.ids[positions] != query_ids[query_idx]
            top_k.take(query_idx[not_self], scores[not_self], positions[not_self])
            num_visited = wave.stop

        found = top_k.places < len(self.ids)
        return (
            query_ids[np.nonzero(found)[0]],
            self.ids[top_k.places[found]],
            top_k.scores[found],
        )

    def _exact_weights(self, queries: pa.Table) -> np.ndarray:
        """Return query weights as float64 if all sums stay exact, otherwise as Python integers."""
        weights = to_matrix(queries["vector"], self.terms)[:, : self.terms]
        max_abs_score = (
            self.terms * int(np.abs(weights).max()) * int(np.abs(self.extremes).max())
        )
        return weights.astype(np.float64 if max_abs_score < 2**53 else object)

    def _score(
        self, weights: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        """Score (query, block) pairs, grouped by block so that each block is read only once."""
        scores = np.empty((len(block_idx), self.forward.shape[1]), np.int64)
        by_block = np.argsort(block_idx, kind="stable")
        for pairs in np.split(
            by_block, np.flatnonzero(np.diff(block_idx[by_block])) + 1
        ):
            block_weights = self.forward[block_idx[pairs[0]]].astype(weights.dtype)
            scores[pairs] = weights[query_idx[pairs]] @ block_weights.T
        self.blocks_scored += len(block_idx)
        return scores


class _TopKBuffer:
    """Running top-k scores and row positions for each query, sorted by descending score."""

    def __init__(self, queries: int, k: int, nowhere: int):
        self.scores = np.full((queries, k), _NO_SCORE)
        self.places = np.full((queries, k), nowhere)

    def would_take(
        self, query_idx, scores: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1:]
        kth_position = self.places[query_idx, -1:]
        return (scores > kth_score) | (
            (scores == kth_score) & (positions < kth_position)
        )

    def take(
        self, query_idx: np.ndarray, scores: np.ndarray, positions: np.ndarray
    ) -> None:
        num_queries, k = self.scores.shape
        query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
        scores = np.append(self.scores, scores)
        positions = np.append(self.places, positions)
        query_offsets = lengths_to_offsets(np.bincount(query_idx))[:-1, None]
        top_k_idx = np.lexsort((positions, -scores, query_idx))[
            query_offsets + np.arange(k)
        ]
        self.scores, self.places = scores[top_k_idx], positions[top_k_idx]
