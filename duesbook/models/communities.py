"""Detect communities of branches from the member transfers between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from duesbook.operators.graph import connected_components
from duesbook.operators.organisations import BRANCH_LINKS, PartnerLookup
from duesbook.operators.skew import skew_join
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_table


def branch_communities(
    spark: SparkSession, data_dir: str, min_share: float = 0.1, min_members: int = 2
) -> DataFrame:
    """Assign a ``community_id`` to each branch with transfers, to suggest shared umbrella groups.

    ``movers`` counts members who chose to transfer into or out of the branch, and ``cohesion`` is
    the share of its community's movers who stayed within the community. See ``group_by_affinity``.
    """
    transfer_edges = materialize(
        build_transfer_edges(read_table(spark, data_dir, "partners"))
    )
    return group_by_affinity(transfer_edges, min_share, min_members).selectExpr(
        "node AS branch_id",
        "community AS community_id",
        "community_size",
        "weight AS movers",
        "cohesion",
    )


def build_transfer_edges(partners: DataFrame) -> DataFrame:
    """Build symmetric edges (``a``, ``b``) weighted by the number of transfers between branches."""
    partner_lookup = PartnerLookup(partners)
    transfers = (
        partners.filter("department_id <> department_choice_id")
        .groupBy(*BRANCH_LINKS)
        .count()
    )
    transfers = partner_lookup.look_up(transfers, "department_id", "default")
    return (
        partner_lookup.look_up(transfers, "department_choice_id", "chosen")
        .selectExpr(
            "stack(2, default_id, chosen_id, chosen_id, default_id) AS (a, b)", "count"
        )
        .dropna()
        .groupBy("a", "b")
        .agg(F.sum("count").alias("weight"))
    )


def group_by_affinity(edges: DataFrame, min_share: float, min_weight: int) -> DataFrame:
    """Run affinity clustering (Bateni et al., 2017) on a symmetric weighted graph.

    Each iteration merges every cluster with its strongest neighbour, provided their edge weight is
    at least ``min_weight`` and at least ``min_share`` of the cluster's total weight, then contracts
    the graph to the merged clusters. Unlike modularity, this criterion is independent of graph
    size. Each community is labelled with its smallest node id.
    """
    nodes = edges.groupBy("a").agg(F.sum("weight").alias("weight"))
    nodes = nodes.selectExpr("a AS node", "a AS community", "weight")
    while True:
        components = connected_components(
            _strongest_edges(edges, min_share, min_weight)
        )
        if components.isEmpty():
            break
        nodes = materialize(_relabel(nodes, "community", components, "node"))
        edges = _relabel(_relabel(edges, "a", components, "b"), "b", components, "a")
        edges = materialize(
            edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )

    cohesion = edges.groupBy(col("a").alias("community")).agg(
        expr("sum(if(a = b, weight, 0)) / sum(weight) AS cohesion")
    )
    sizes = nodes.groupBy("community").agg(expr("count(*) AS community_size"))
    community_stats = sizes.join(cohesion, "community")
    return skew_join(nodes, community_stats, ["community"], "inner", spread_by=["node"])


def _strongest_edges(edges: DataFrame, min_share: float, min_weight: int) -> DataFrame:
    strongest = edges.groupBy("a").agg(
        expr("max(struct(weight, b)) FILTER (WHERE a <> b) AS best"),
        expr("sum(weight) AS volume"),
    )
    weight_threshold = greatest(col("volume") * min_share, lit(min_weight))
    return strongest.filter(col("best.weight") >= weight_threshold).select(
        "a", "best.b"
    )


def _relabel(
    df: DataFrame, column: str, components: DataFrame, spread_by: str
) -> DataFrame:
    labels = components.withColumnRenamed("node", column)
    joined = skew_join(df, labels, [column], spread_by=[spread_by])
    return joined.withColumn(column, coalesce("component", column)).drop("component")
