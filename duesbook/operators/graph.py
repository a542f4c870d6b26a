"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared scratch directory. This truncates the lineage, so plans
stay short and losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duesbook.functions.membership import is_person
from duesbook.operators.skew import shared, skew_join
from duesbook.sources.scratch import materialize

# Maximum number of persons to traverse one hop at a time. If a chain is longer, pointer jumping
# runs over all partners, which keeps the number of iterations logarithmic.
_SINGLE_STEPS = 4


def find_ancestors(start_nodes: DataFrame, partners: DataFrame) -> DataFrame:
    """Follow ``partner_up_id`` from each distinct ``org_id`` in ``start_nodes``, to any depth.

    Returns the start node's columns once per visited partner, including itself, with
    ``ancestor_id``, ``depth`` and ``link``. ``link`` is ``parent`` if the chain continues, and
    otherwise the termination reason: ``top``, ``dangling`` or ``cycle``.

    Uses pointer jumping: each iteration extends a chain with the chain of its next partner, so
    depth d takes log2(d) iterations.
    """
    chains = get_reachable_links(start_nodes, partners).selectExpr(
        "id",
        "array(id) AS chain",
        "parent AS next",
        "if(parent IS NULL, 'top', NULL) AS ending",
    )
    while not (unfinished := chains.filter("ending IS NULL").drop("ending")).isEmpty():
        suffixes = chains.selectExpr(
            "id AS next", "chain AS rest", "next AS beyond", "ending"
        )
        extended = skew_join(
            unfinished, suffixes, ["next"], spread_by=["id"]
        ).selectExpr(
            "id",
            "nvl(array_union(chain, rest), chain) AS chain",
            "beyond AS next",
            """CASE WHEN rest IS NULL THEN 'dangling' WHEN arrays_overlap(chain, rest) THEN 'cycle'
                    ELSE ending END AS ending""",
        )
        chains = materialize(chains.filter("ending IS NOT NULL").unionByName(extended))
    return (
        start_nodes.join(chains.withColumnRenamed("id", "org_id"), "org_id")
        .selectExpr(
            "*",
            "size(chain) - 1 AS deepest",
            "posexplode(chain) AS (depth, ancestor_id)",
        )
        .selectExpr(
            *start_nodes.columns,
            "ancestor_id",
            "depth",
            "if(depth = deepest, ending, 'parent') AS link",
        )
    )


def get_reachable_links(start_nodes: DataFrame, partners: DataFrame) -> DataFrame:
    """Return ``id`` and ``parent`` of organisations, start nodes and the few persons they reach.

    Most parents are households of persons, which no chain reaches. Falls back to all partners if
    the traversal does not finish within ``_SINGLE_STEPS`` hops.
    """
    links = partners.selectExpr("id", "partner_up_id AS parent", "organisation_type_id")
    flagged = links.join(
        start_nodes.selectExpr("org_id AS id", "true AS is_start"), "id", "left"
    )
    visited = materialize(
        flagged.filter(~is_person() | col("is_start")).select("id", "parent")
    )
    links = links.select("id", "parent")
    frontier = visited
    for _ in range(_SINGLE_STEPS):
        next_ids = (
            frontier.selectExpr("parent AS id").dropna().subtract(visited.select("id"))
        )
        frontier = materialize(links.join(next_ids, "id", "left_semi"))
        visited = visited.unionByName(frontier)
        if frontier.filter("parent IS NOT NULL").isEmpty():
            return visited
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge (``a``, ``b``) with ``component``, its minimum reachable id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths halve with each iteration, the edge count never grows
    and neighbours are only ever aggregated, so it scales to long paths and high-degree nodes.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(shared(_large_star(links))))
    leaves = links.selectExpr("high AS node", "low AS component")
    return leaves.unionByName(
        links.selectExpr("low AS node", "low AS component").distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every component is a star rooted at its minimum id.

    This holds when every node with a lower neighbour has no other neighbour.
    """
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(expr("min(low) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = skew_join(links, min_neighbours, ["low"], spread_by=["high"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = skew_join(
        links, _min_neighbours(links), ["high"], "inner", spread_by=["low"]
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
