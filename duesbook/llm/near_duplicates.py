"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are deduplicated, so exact duplicates add no further cost.
2. Chosen-path trees route similar sets to the same leaves (``chosen_paths``). Only ids are
   shuffled.
3. Leaves with the same minimum id are merged into a bucket (the ``family`` column), since most
   trees produce the same leaves. Large buckets that mostly overlap are merged too. All pairs in a
   bucket are compared on their full sets.
4. Each comparison emits a spanning forest rather than all matching pairs, and the forests are
   merged into connected components.

A bucket that is too large for one task is split into blocks, and its most central member, the pivot
(``centre``), is replicated to each block. Members connected to the pivot in their block are
resolved (``settled``), because edges between them cannot change the components. For the rest, exact
bounds produce smaller buckets (``crowds``). Buckets that are still large get their own pivot in
another pass, and the others are compared by block pairs. Large clusters of near duplicates, or of
texts that share a passage, therefore take linear work, and no relevant edge is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from duesbook.llm.arrays import lengths_to_offsets, pack_lists
from duesbook.llm.chosen_paths import ForestConfig, build_leaves
from duesbook.llm.crowds import split_large_buckets
from duesbook.llm.frames import pack_row_struct, split_by_bloom_filter
from duesbook.llm.shingles import (
    SKETCH_SCHEMA,
    cluster_similar_sets,
    shingle_sets,
    sketch,
)
from duesbook.llm.texts import map_text_batches
from duesbook.operators.graph import connected_components
from duesbook.operators.skew import HotKeys, skew_join, hash_repartition
from duesbook.sources.scratch import materialize

_TEXT_KEY = ["id", "text_hash"]
_TILE = ("family", "tile")
_COMPARED_SCHEMA = "family long, id long, first_id long, settled boolean, n_shingles long, own array<long>"
# Up to this many blocks of active members, comparing block pairs is cheaper than another pivot pass.
_FEW_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity for two sets to match.
        width: number of words per shingle.
        recall: probability of finding a pair that is exactly at the threshold and deep in the
            trees. Typical or more similar pairs are missed far less often.
        leaf_size: maximum size of a node that is compared instead of split further.
        block_rows, block_shingles: approximate size limits for one block of a bucket.
        further_centres: maximum number of extra pivot passes over the rest of a large bucket
            before falling back to block pairs. Affects performance only, never the result.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.999
    leaf_size: int = 512
    block_rows: int = 1024
    block_shingles: int = 1 << 19
    further_centres: int = 3
    seed: int = 0

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def blocks(self, condition: str = "true") -> Column:
        """Aggregate ``n_shingles`` into the block count for members matching ``condition``."""
        capacity = self.block_shingles
        load = f"least(greatest(n_shingles, {capacity // self.block_rows}), {capacity // 2})"
        return expr(f"ceil(sum(if({condition}, {load}, 0)) / {capacity})")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the document's connected component, and ``kept`` is true
    when it equals the document's id. Words are split on ASCII whitespace, with A-Z lowercased. A
    text shorter than the shingle width has one shingle; a null or blank text has none and never
    matches.

    A row with a null id never matches, has a null component and is kept. Duplicate input rows each
    produce an output row. Edges use the minimum id of each distinct set, so two different texts
    with the same minimum id share a group. Other columns are ignored.
    """
    return _label_components(
        _with_document_keys(documents, id_column, text_column), similarity
    ).selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Only candidates for removal are shuffled.
    """
    keyed_docs = _with_document_keys(documents, id_column, text_column)
    key = xxhash64(*_TEXT_KEY).alias("key")
    duplicate_keys = materialize(
        _label_components(keyed_docs, similarity)
        .groupBy(*_TEXT_KEY, key)
        .agg(expr("bool_or(id <> component_id) AS goes"), expr("count(*) AS repeats"))
        .filter("goes OR repeats > 1")
    )
    candidates, unaffected = split_by_bloom_filter(
        keyed_docs.select("row", *_TEXT_KEY, key), duplicate_keys, "key"
    )
    row_number = F.row_number().over(Window.partitionBy(*_TEXT_KEY).orderBy("id"))
    deduplicated = (
        candidates.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(duplicate_keys, _TEXT_KEY, "left")
        .filter("goes IS NOT TRUE")
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def _with_document_keys(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        pack_row_struct(documents),
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_hash"),
        col(text_column).alias("text"),
    )


def _label_components(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    forest = ForestConfig.for_recall(similarity.threshold, similarity.recall)
    sketch_fn = partial(sketch, width=similarity.width, seed=similarity.seed)
    sketch_col = map_text_batches("text", SKETCH_SCHEMA, lambda: sketch_fn).alias(
        "sketch"
    )
    sketches = materialize(
        keyed_docs.select(*_TEXT_KEY, sketch_col).select(*_TEXT_KEY, "sketch.*")
    )

    sets = materialize(
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            expr("min(struct(id, text_hash, signature)) first"), expr("count(*) copies")
        )
        .select("fingerprint", "n_shingles", "copies", "first.*")
    )
    leaves = build_leaves(sets, forest, similarity.leaf_size, similarity.seed)
    components = connected_components(
        _build_similarity_edges(leaves, sets, keyed_docs, similarity)
    )

    duplicate_sets = materialize(
        sets.join(components.withColumnRenamed("node", "id"), "id", "left")
        .filter("copies > 1 OR component <> id")
        .selectExpr("fingerprint", "copies", "nvl(component, id) AS component")
    )
    hot_keys = HotKeys(duplicate_sets, ["fingerprint"], weight="copies")
    # All empty sets share one fingerprint; null it so that those rows are spread across tasks.
    join_key = expr("if(id IS NOT NULL AND n_shingles > 0, fingerprint, NULL)")
    sketches = sketches.withColumn("fingerprint", join_key)
    return skew_join(
        sketches, duplicate_sets, ["fingerprint"], spread_by=_TEXT_KEY, hot=hot_keys
    ).selectExpr(*_TEXT_KEY, "n_shingles", "nvl(component, id) AS component_id")


def _build_similarity_edges(
    leaves: DataFrame,
    sets: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all similar pairs in the leaves."""
    members = materialize(
        leaves.groupBy(col("least_id").alias("family"), "id")
        .agg(F.sum("size").alias("company"))
        .join(sets.select(*_TEXT_KEY, "n_shingles"), "id")
    )
    candidates, _ = split_by_bloom_filter(keyed_docs, members, "id")
    member_docs = candidates.join(members.select(*_TEXT_KEY).distinct(), _TEXT_KEY)
    texts = materialize(member_docs.dropDuplicates(_TEXT_KEY).select("id", "text"))

    comparisons = []
    for passes_left in range(similarity.further_centres, -1, -1):
        comparisons.append(
            _compare(_assign_blocks_with_pivots(members, similarity), texts, similarity)
        )
        if (unresolved := _get_unresolved_buckets(comparisons[-1])) is None:
            break
        buckets = materialize(
            split_large_buckets(unresolved, similarity.fraction, similarity.leaf_size)
        )
        buckets = _with_block_counts(buckets, similarity)
        needs_pivot = (col("loose") > _FEW_BLOCKS) & lit(passes_left > 0)
        comparisons.append(
            _compare(
                _assign_block_pairs(buckets.filter(~needs_pivot)), texts, similarity
            )
        )
        # The next pivot is the active member with the fewest rare shingles.
        pivot_score = expr("if(passive, 0, 1 / (1 + n_rare)) AS company")
        members = materialize(
            buckets.filter(needs_pivot).select(
                "family", "id", "n_shingles", pivot_score
            )
        )
        if members.isEmpty():
            break
    return reduce(DataFrame.unionByName, comparisons).selectExpr(
        "id AS a", "first_id AS b"
    )


def _assign_blocks_with_pivots(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member to one block, replicating a large bucket's pivot to all its blocks."""
    members, large_buckets = _merge_large_buckets(members, similarity)
    hot_keys = HotKeys(large_buckets, ["family"], weight="blocks")
    member_block = "array(pmod(xxhash64(family, id), nvl(blocks, 1)))"
    return skew_join(
        members, large_buckets, ["family"], spread_by=["id"], hot=hot_keys
    ).selectExpr(
        "family",
        "id",
        "id <=> centre AS is_centre",
        f"explode(if(id = centre, sequence(0, blocks - 1), {member_block})) AS tile",
    )


def _get_unresolved_buckets(comparisons: DataFrame) -> DataFrame | None:
    """Return the non-pivot members of large buckets with an unresolved member, if there are any."""
    members = comparisons.filter("own IS NOT NULL")
    if members.filter("NOT settled").isEmpty():
        return None
    unresolved = materialize(
        members.groupBy("family")
        .agg(expr("count(*) AS size"), expr("every(settled) AS closed"))
        .filter("NOT closed")
    )
    hot_keys = HotKeys(unresolved, ["family"], weight="size")
    return skew_join(
        members, unresolved, ["family"], "left_semi", spread_by=["id"], hot=hot_keys
    )


def _find_large_buckets(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the buckets that span multiple ``blocks``, with ``size`` and pivot (``centre``)."""
    # The member that appears most often in the largest leaves is the most central in its bucket.
    pivot = expr("max_by(id, struct(company, id)) AS centre")
    return materialize(
        members.groupBy("family")
        .agg(similarity.blocks().alias("blocks"), expr("count(*) AS size"), pivot)
        .filter("blocks > 1")
    )


def _merge_large_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Merge each large bucket into one with a lower id that contains most of its members.

    Returns the updated members and large buckets.
    """
    large_buckets = _find_large_buckets(members, similarity)
    hot_keys = HotKeys(large_buckets, ["family"], weight="size")
    merges = materialize(
        skew_join(
            members, large_buckets, ["family"], "inner", spread_by=["id"], hot=hot_keys
        )
        .withColumn("home", F.min("family").over(Window.partitionBy("id")))
        .groupBy("family", "home")
        .agg(expr("count(*) / max(size) AS share"))
        .filter("home <> family AND share > 0.5")
    )
    if merges.isEmpty():
        return members, large_buckets
    members = materialize(
        skew_join(members, merges, ["family"], spread_by=["id"], hot=hot_keys)
        .groupBy(expr("nvl(home, family) AS family"), "id", "n_shingles")
        .agg(F.sum("company").alias("company"))
    )
    return members, _find_large_buckets(members, similarity)


def _with_block_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep buckets with a pair to compare; add total (``blocks``) and active (``loose``) counts."""
    total_blocks = similarity.blocks()
    active_blocks = similarity.blocks("NOT passive")
    buckets = materialize(
        members.groupBy("family")
        .agg(
            total_blocks.alias("blocks"),
            active_blocks.alias("loose"),
            expr("count(*) AS size"),
        )
        .filter("size > 1 AND loose > 0")
    )
    hot_keys = HotKeys(buckets, ["family"], weight="size")
    return skew_join(
        members, buckets, ["family"], "inner", spread_by=["id"], hot=hot_keys
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign a bucket's active members to their own blocks and pair each with every other block."""
    member_hash = "xxhash64(family, id)"
    return (
        members.selectExpr(
            "family",
            "id",
            f"if(passive, loose + pmod({member_hash}, blocks - loose + 1), pmod({member_hash}, loose)) AS block",
            "explode(sequence(0, if(passive, loose - 1, blocks))) AS other",
        )
        .filter("block <> other")
        .selectExpr(
            "family",
            "id",
            "false AS is_centre",
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
        )
    )


def _compare(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare all documents in each tile and label matches with their cluster's ``first_id``.

    Documents that share a tile with a pivot are always returned, with ``own`` holding their
    shingles that are not in the pivot.
    """
    width = similarity.width
    threshold = similarity.fraction

    def compare_tile(tile):
        tile = tile.sort_by("id")
        sets = shingle_sets(tile["text"].combine_chunks(), width)
        clusters = cluster_similar_sets(sets, threshold)
        is_pivot = tile["is_centre"].to_numpy()
        compared_to_pivot = ~is_pivot & is_pivot.any()
        edges = {
            "family": tile["family"],
            "id": tile["id"],
            "first_id": tile["id"].take(clusters),
            "settled": np.isin(clusters, clusters[is_pivot]),
            "n_shingles": [len(shingles) for shingles in sets],
            "own": _subtract_pivot_shingles(sets, is_pivot),
        }
        return pa.table(edges).filter(
            (np.bincount(clusters)[clusters] > 1) | compared_to_pivot
        )

    tiles = hash_repartition(seats.join(texts, "id"), *_TILE).groupBy(*_TILE)
    return materialize(tiles.applyInArrow(compare_tile, _COMPARED_SCHEMA))


def _subtract_pivot_shingles(sets: list[np.ndarray], is_pivot: np.ndarray) -> pa.Array:
    """Return each set minus the pivot's shingles; null for the pivot or if there is no pivot."""
    if not is_pivot.any():
        return pa.nulls(len(sets), pa.list_(pa.int64()))
    pivot = sets[is_pivot.argmax()]
    differences = [
        hashes[pivot.take(pivot.searchsorted(hashes), mode="clip") != hashes]
        for hashes in sets
    ]
    lists = pack_lists(
        np.concatenate(differences).view(np.int64),
        lengths_to_offsets(list(map(len, differences))),
    )
    return lists.take(pa.array(np.arange(len(sets)), mask=is_pivot))
