"""Shared helpers for both vector searches: input validation and batched search across shards."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence

from duesbook.operators.skew import deterministic_salt, hash_repartition

# Number of queries a task searches at once. Bounds the size of its intermediate arrays.
_QUERY_BATCH_SIZE = 1024

# Maps a table of queries to the query ids, matched vector ids and scores of its hits in one shard.
ShardSearch = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    """Select ``id`` and ``vector`` where both are non-null and no component is null or non-finite.

    Rows are deduplicated by id, keeping the greatest vector.
    """
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    return (
        df.select(
            col(id_column).cast("long").alias("id"),
            col(vector_column).cast(f"array<{element_type}>").alias("vector"),
        )
        .filter(f"id IS NOT NULL AND {all_finite}")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def partition_count(df: DataFrame, rows_per_partition: int) -> int:
    """Return the number of partitions needed for the target partition size, at least one."""
    return max(1, math.ceil(df.count() / rows_per_partition))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    load_shard: Callable[[pa.Table], ShardSearch],
    score_type: str,
    k: int,
    queries_per_task: int,
) -> DataFrame:
    """Search every ``shard`` of an index and merge the hits into the top ``k`` per query.

    Neither side is broadcast. Each task processes one shard and one batch of queries, so its
    memory use and runtime stay constant as the two tables grow.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_batches = partition_count(queries, queries_per_task)
    index = index.withColumn("batch", explode(sequence(lit(0), lit(num_batches - 1))))
    queries = queries.withColumn(
        "batch", deterministic_salt(["id"], num_batches)
    ).withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
    arrow_score_type = pa.float64() if score_type == "double" else pa.int64()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
    )

    def search_shard(shard, query_batch):
        hits = [schema.empty_table()]
        if len(shard):
            search_fn = load_shard(shard)
            for start in range(0, len(query_batch), _QUERY_BATCH_SIZE):
                hit_columns = search_fn(query_batch.slice(start, _QUERY_BATCH_SIZE))
                hits.append(pa.table(list(hit_columns), schema=schema))
        return pa.concat_tables(hits)

    group_keys = ("shard", "batch")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        hash_repartition(index, *group_keys)
        .groupBy(*group_keys)
        .cogroup(hash_repartition(queries, *group_keys).groupBy(*group_keys))
        .applyInArrow(search_shard, f"query_id long, vec_id long, score {score_type}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
