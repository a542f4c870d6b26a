"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Rows are hash-partitioned into shards of bounded
size, every shard is searched, and the hits are merged.

Each shard is stored as one row of flat arrays. Nodes are numbered from the top layer down, so a
layer holds the first ``layer_sizes[layer]`` nodes and node 0 is the entry point. ``neighbours`` has
``degree`` entries per node and layer, bottom layer first, padded with -1. Duplicate vectors share
one node, whose ids are ``ids[id_offsets[node]:id_offsets[node + 1]]``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duesbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    to_matrix,
)
from duesbook.llm.vectors import partition_count, search_shards, select_valid_vectors
from duesbook.operators.skew import deterministic_salt, hash_repartition
from duesbook.sources.scratch import materialize

INDEX_SCHEMA = (
    "shard int, ids array<long>, id_offsets array<long>, directions array<double>, "
    "layer_sizes array<long>, neighbours array<int>"
)

_NODE_BATCH_SIZE = 256


def build_graph_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    links: int = 16,
    candidates: int = 96,
    shard_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Build a materialized HNSW index of all valid vectors, one row per shard (``INDEX_SCHEMA``).

    Rows are skipped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are zero-padded. Other columns are ignored.

    Args:
        links: number of earlier nodes a new node links to (M); the maximum degree is twice this.
        candidates: number of nearest nodes those links are selected from (efConstruction).
    """
    vectors = _filter_nonzero_vectors(rows, id_column, vector_column)
    sharded_df = vectors.withColumn(
        "shard", deterministic_salt(["id"], partition_count(rows, shard_rows))
    )

    def build_shard(shard):
        shard = shard.sort_by("id")
        unique_vectors, nodes = np.unique(
            _to_unit_vectors(shard["vector"]), axis=0, return_inverse=True
        )
        levels = np.random.default_rng(seed).exponential(
            1 / np.log(links), len(unique_vectors)
        )
        level_order = np.argsort(-levels)
        directions = unique_vectors[level_order]
        nodes = np.argsort(level_order)[nodes]
        layer_sizes = np.cumsum(np.bincount(levels.astype(int))[::-1])[::-1]
        points = directions.astype(np.float32)
        arrays = {
            "ids": shard["id"].to_numpy()[np.argsort(nodes, kind="stable")],
            "id_offsets": lengths_to_offsets(np.bincount(nodes)),
            "directions": directions,
            "layer_sizes": layer_sizes.copy(),
            "neighbours": np.vstack(
                [_build_layer(points[:n], links, candidates) for n in layer_sizes]
            ),
        }
        columns = {
            name: pack_lists(array, [0, array.size]) for name, array in arrays.items()
        }
        return pa.table({"shard": shard["shard"][:1], **columns})

    return materialize(
        hash_repartition(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 96,
    queries_per_task: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the cosine similarity in double precision. The row with the query's own id is
    excluded, and ties go to the smaller id. A query gets fewer rows if there are fewer candidates,
    and none from an empty index. Queries are validated and deduplicated like the rows in
    ``build_graph_index``. A wider ``beam`` improves recall but takes longer.
    """

    def load_shard(row):
        return partial(HnswShard(row).search, k=k, beam=max(beam, k + 1))

    queries = _filter_nonzero_vectors(queries, id_column, vector_column)
    return search_shards(index, queries, load_shard, "double", k, queries_per_task)


def _filter_nonzero_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_valid_vectors(rows, id_column, vector_column, "double")
    return vectors.filter("exists(vector, x -> x <> 0)")


def _to_unit_vectors(vectors: pa.ChunkedArray, min_dim: int = 1) -> np.ndarray:
    matrix = to_matrix(vectors, min_dim)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_layer(points: np.ndarray, links: int, candidates: int) -> np.ndarray:
    """Build one layer's adjacency lists, linking each node to earlier ones in both directions.

    A shard is small enough to find the nearest earlier nodes with a matrix product, which is both
    faster and more accurate than searching the partially built graph.
    """
    selected = []
    for start in range(0, len(points), _NODE_BATCH_SIZE):
        nodes = np.arange(start, min(start + _NODE_BATCH_SIZE, len(points)))
        distance = -(points[nodes] @ points[: nodes[-1] + 1].T)
        distance[:, start:][nodes >= nodes[:, None]] = np.inf
        nearest = np.argpartition(distance, min(candidates, nodes[-1]), axis=1)[
            :, :candidates
        ]
        nearest = np.where(nearest < nodes[:, None], nearest, -1)
        selected.append(_select_diverse_neighbours(points, nodes, nearest, links))

    selected = np.vstack(selected)
    later_nodes = np.nonzero(selected >= 0)[0]
    earlier_nodes = selected[selected >= 0]
    sources, targets = np.append(later_nodes, earlier_nodes), np.append(
        earlier_nodes, later_nodes
    )
    targets = targets[np.argsort(sources, kind="stable")]
    degrees = np.bincount(sources, minlength=len(points))
    offsets, targets = lengths_to_offsets(degrees), np.append(targets, -1)

    def get_neighbours(nodes: np.ndarray, width: int) -> np.ndarray:
        slots = np.arange(width)
        return targets[
            np.where(slots < degrees[nodes, None], offsets[nodes, None] + slots, -1)
        ]

    neighbours = get_neighbours(np.arange(len(points)), 2 * links)
    nodes_to_prune = np.flatnonzero(degrees > 2 * links)
    batch_size = max(1, _NODE_BATCH_SIZE * candidates // max(degrees.max(), 1))
    for start in range(0, len(nodes_to_prune), batch_size):
        nodes = nodes_to_prune[start : start + batch_size]
        neighbours[nodes] = _select_diverse_neighbours(
            points, nodes, get_neighbours(nodes, degrees[nodes].max()), 2 * links
        )
    return neighbours.astype(np.int32)


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidate_nodes: np.ndarray, count: int
) -> np.ndarray:
    """Select neighbours nearest first, deferring any closer to a selected one than to the node."""
    rows = np.arange(len(nodes))
    candidate_vectors = points[candidate_nodes]
    similarities = _cosine_similarities(candidate_vectors, points[nodes])
    priority = np.where(candidate_nodes >= 0, similarities, -np.inf)
    selected = np.empty((len(nodes), count), np.int64)
    for slot in range(count):
        best = priority.argmax(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best] > -np.inf, candidate_nodes[rows, best], -1
        )
        priority[rows, best] = -np.inf
        is_redundant = (
            _cosine_similarities(candidate_vectors, candidate_vectors[rows, best])
            > similarities
        )
        priority = np.where(
            is_redundant, np.minimum(priority, similarities - 3), priority
        )
    return selected


def _cosine_similarities(
    candidate_vectors: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return np.matmul(candidate_vectors, points[:, :, None])[:, :, 0]


class HnswShard:
    """One shard of the index, loaded into memory within a task."""

    def __init__(self, row: pa.Table):
        def read_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        layer_sizes = read_array("layer_sizes")
        self.ids = read_array("ids")
        self.id_offsets = read_array("id_offsets")
        self.directions = read_array("directions").reshape(layer_sizes[0], -1)
        self.points = self.directions.astype(np.float32)
        self.layers = np.split(
            read_array("neighbours").reshape(layer_sizes.sum(), -1),
            np.cumsum(layer_sizes)[:-1],
        )

    def search(
        self, queries: pa.Table, k: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, neighbour ids and cosine similarities of each query's top ``k``."""
        dim = self.directions.shape[1]
        query_vectors = _to_unit_vectors(queries["vector"], dim)[:, :dim]
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes = self._walk(layer, query_vectors.astype(np.float32), nodes, 1)
        nodes = self._walk(
            self.layers[0], query_vectors.astype(np.float32), nodes, beam
        )
        scores = np.stack(
            [
                (self.directions[neighbours] * query_vectors).sum(axis=1)
                for neighbours in nodes.T
            ],
            1,
        )

        # Take each node's k + 1 smallest ids, since one of them may be the query's own.
        query_indices, scores, nodes = (
            np.nonzero(nodes >= 0)[0],
            scores[nodes >= 0],
            nodes[nodes >= 0],
        )
        hit_offsets = lengths_to_offsets(
            np.minimum(np.diff(self.id_offsets)[nodes], k + 1)
        )
        hit_indices = offsets_to_row_indices(hit_offsets)
        ids = self.ids[
            self.id_offsets[nodes][hit_indices]
            + np.arange(len(hit_indices))
            - hit_offsets[hit_indices]
        ]
        query_ids = queries["id"].to_numpy()[query_indices[hit_indices]]
        scores = scores[hit_indices]
        order = np.lexsort((ids, -scores, query_ids))
        order = order[ids[order] != query_ids[order]]
        sorted_query_ids = query_ids[order]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids)
            < k
        ]
        return query_ids[top_k], ids[top_k], scores[top_k]

    def _walk(
        self,
        layer: np.ndarray,
        query_vectors: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a batched best-first search until every query has expanded its whole beam."""
        query_indices = np.arange(len(query_vectors))
        nodes = np.full((len(query_vectors), beam), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, :1], scores[:, :1] = entry_points, _cosine_similarities(
            self.points[entry_points], query_vectors
        )
        unexpanded = nodes >= 0
        # The last column is a sentinel for the -1 padding in the adjacency lists.
        visited = np.zeros((len(query_vectors), len(layer) + 1), bool)
        visited[:, -1] = visited[query_indices, entry_points[:, 0]] = True

        while len(active := query_indices[unexpanded.any(axis=1)]):
            slot = unexpanded[active].argmax(axis=1)
            unexpanded[active, slot] = False
            neighbours = layer[nodes[active, slot]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_scores = np.where(
                is_new,
                _cosine_similarities(self.points[neighbours], query_vectors[active]),
                -np.inf,
            )
            top_indices = np.argsort(
                -np.hstack([scores[active], new_scores]), axis=1, kind="stable"
            )[:, :beam]
            updates = (
                (nodes, np.where(is_new, neighbours, -1)),
                (scores, new_scores),
                (unexpanded, is_new),
            )
            for state, new_values in updates:
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_indices, axis=1
                )
        return nodes
