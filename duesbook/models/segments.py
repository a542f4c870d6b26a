"""Segment branches into peer groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, broadcast, col, expr, lit, log

from duesbook.operators.coverage import member_years
from duesbook.operators.organisations import PartnerLookup, sum_by_branch
from duesbook.period import REPORT_YEAR
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import Snapshot, read_snapshot

GROWTH_YEARS = 3
BRANCHES_PER_TASK = 100_000

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "growth": ("gained", "members_earlier"),
    "retention": ("kept", "members_before"),
    "recruited_share": ("recruits", "members"),
}

# Smooth each branch's ratios toward the global mean by adding this many average members, so that
# small samples do not produce extreme values.
AVERAGE_MEMBERS = 10


def branch_segments(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster branches by size, growth, retention and recruitment, and add their peers' mean rate.

    Segments come from k-means on the standardised features, and are numbered from 1 by ascending
    branch size. ``rate_gap`` is how much more a branch receives per member than its peers.
    """
    features = materialize(build_branch_features(read_snapshot(spark, data_dir), year))
    segmented = features.withColumn("segment", lit(1))
    num_branches = features.count()
    if min(num_branches, segments) > 1:
        # Seeded initialisation samples rows by position, so reproducible results require
        # deterministic partitioning and row order.
        partitioned = features.repartition(
            num_branches // BRANCHES_PER_TASK + 2, "branch_id"
        )
        segmented = materialize(
            _cluster_branches(
                partitioned.sortWithinPartitions("branch_id"), segments, seed
            )
        )
    segment_stats = segmented.groupBy("segment").agg(
        expr("count(*) AS segment_size"), expr("double(avg(rate)) AS peer_rate")
    )
    return segmented.join(broadcast(segment_stats), "segment").selectExpr(
        "branch_id",
        "segment",
        "segment_size",
        "members",
        *RATIOS,
        "rate",
        "peer_rate",
        "rate - peer_rate AS rate_gap",
    )


def build_branch_features(snapshot: Snapshot, year: int) -> DataFrame:
    """Compute ``members``, ``RATIOS`` and ``rate`` for every branch with members in the year."""
    in_current_year, in_previous_year, in_base_year = (
        f"array_contains(years, {year - lag})" for lag in (0, 1, GROWTH_YEARS)
    )
    measures = {
        "members": f"int({in_current_year})",
        "members_before": f"int({in_previous_year})",
        "members_earlier": f"int({in_base_year})",
        "gained": f"int({in_current_year}) - int({in_base_year})",
        "kept": f"int({in_current_year} AND {in_previous_year})",
        "recruits": f"int({in_current_year} AND recruiting_organisation_id IS NOT NULL)",
    }
    counts = materialize(
        sum_by_branch(
            member_years(snapshot, year),
            PartnerLookup(snapshot.partners),
            [],
            **{name: expr(measure) for name, measure in measures.items()},
        )
    )
    global_means = counts.selectExpr(
        *(
            f"coalesce(try_divide(sum({numerator}), sum({denominator})), 0)"
            for numerator, denominator in RATIOS.values()
        )
    ).first()
    smoothed_ratios = [
        (
            (col(numerator) + global_mean * AVERAGE_MEMBERS)
            / (col(denominator) + AVERAGE_MEMBERS)
        ).alias(name)
        for (name, (numerator, denominator)), global_mean in zip(
            RATIOS.items(), global_means
        )
    ]
    rates = snapshot.partners.selectExpr(
        "id AS branch_id", "remittance_exist_member AS rate"
    )
    branches = counts.filter("members > 0").join(rates, "branch_id")
    return branches.select("branch_id", "members", *smoothed_ratios, "rate")


def _cluster_branches(features: DataFrame, segments: int, seed: int) -> DataFrame:
    assembled = features.withColumn(
        "measures", array_to_vector(array(log("members"), *RATIOS))
    )
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=segments, seed=seed, tol=0.01).fit(scaled)
    centroid_sizes = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_size = sorted(
        range(len(centroid_sizes)), key=centroid_sizes.__getitem__
    )
    segment = array_position(lit(clusters_by_size), col("prediction")).cast("int")
    return model.transform(scaled).select(*features.columns, segment.alias("segment"))
