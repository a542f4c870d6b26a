"""Bucket similar sets into the leaves of random trees using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node
samples positions in the MinHash signatures and partitions its documents into child nodes by their
tokens at those positions. The sampled positions depend on the path to the node. Two sets with
similarity s match at a position with probability s, so similar sets tend to share a leaf while
dissimilar sets are separated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, xxhash64

from duesbook.llm.frames import split_by_bloom_filter
from duesbook.llm.shingles import SIGNATURE_SIZE
from duesbook.operators.skew import HotKeys, skew_join
from duesbook.sources.scratch import materialize

# The recall guarantee holds up to this tree depth. Most leaves are at depth 1.
_PLANNED_DEPTH = 3


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters: number of trees, branching factor and signature tokens per branch."""

    trees: int
    branches: int
    tokens: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> ForestConfig:
        """Size a forest so a pair at ``threshold`` shares a leaf with probability >= ``recall``."""
        if not (0.1 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.1 to 1, and the recall between 0 and 1"
            )
        tokens = max((n for n in range(1, 9) if threshold**n >= 0.3), default=1)
        # Aim for a pair at the threshold to collide in 1.5 children per node on average.
        branches = math.ceil(1.5 / threshold**tokens)

        num_matches = np.arange(SIGNATURE_SIZE + 1)
        binom_coeffs = np.array(
            [float(math.comb(SIGNATURE_SIZE, n)) for n in num_matches]
        )
        pmf = (
            binom_coeffs
            * threshold**num_matches
            * (1 - threshold) ** (SIGNATURE_SIZE - num_matches)
        )
        if pmf[0] >= 1 - recall:
            raise ValueError(f"Signatures are too short for a recall of {recall}")
        collision_prob, miss_prob = (num_matches / SIGNATURE_SIZE) ** tokens, 0
        for _ in range(_PLANNED_DEPTH):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** branches
        return cls(
            next(n for n in count(1) if pmf @ miss_prob**n <= 1 - recall),
            branches,
            tokens,
        )


def build_leaves(
    sets: DataFrame, forest: ForestConfig, leaf_size: int, seed: int
) -> DataFrame:
    """Build all trees level by level from ``id`` and ``signature`` rows and return their leaves.

    Returns one row per ``id`` in each non-singleton leaf, with the leaf's ``size`` and ``least_id``.
    A node becomes a leaf if it has at most ``leaf_size`` members, or if it retains so much of its
    parent that further splitting would multiply its rows. In the latter case its members share most
    of their text, and the ``crowds`` module separates them. All other nodes shrink at each level,
    so the depth is logarithmic.
    """
    signatures = sets.select("id", "signature")
    roots_expr = f"explode(transform(sequence(1, {forest.trees}), tree -> xxhash64({seed}, tree)))"
    nodes = signatures.selectExpr("*", f"{roots_expr} AS node", "bigint(NULL) AS size")
    is_dense = f"{forest.branches} * size >= parent_size"
    leaves = []
    while True:
        children = _split_nodes(nodes, forest)
        node_stats = materialize(
            children.groupBy("node")
            .agg(
                *map(
                    expr, ("count(*) size", "min(id) least_id", "max(size) parent_size")
                )
            )
            .filter("size > 1")
            .selectExpr("*", f"size <= {leaf_size} OR ({is_dense}) IS TRUE AS is_leaf")
            .drop("parent_size")
        )
        hot_keys = HotKeys(node_stats, ["node"], weight="size")
        candidates, _ = split_by_bloom_filter(children.drop("size"), node_stats, "node")
        members = materialize(
            skew_join(
                candidates,
                node_stats,
                ["node"],
                "inner",
                spread_by=["id"],
                hot=hot_keys,
            )
        )
        leaves.append(members.filter("is_leaf").select("id", "size", "least_id"))
        if node_stats.filter("NOT is_leaf").isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        frontier = members.filter("NOT is_leaf").select("id", "node", "size")
        candidate_signatures, _ = split_by_bloom_filter(signatures, frontier, "id")
        nodes = frontier.join(candidate_signatures, "id")


def _split_nodes(nodes: DataFrame, forest: ForestConfig) -> DataFrame:
    """Assign each member to one child node per branch. A node's id is the hash of its path."""
    branch = explode(sequence(lit(1), lit(forest.branches)))
    paths = nodes.withColumn("branch", branch).withColumn(
        "node", xxhash64("node", "branch")
    )
    token_expr = f"substring(signature, 2 * int(pmod(node, {SIGNATURE_SIZE})) + 1, 2)"
    for _ in range(forest.tokens):
        paths = paths.withColumn("node", expr(f"xxhash64(node, {token_expr})"))
    return paths.select("node", "id", "size")
