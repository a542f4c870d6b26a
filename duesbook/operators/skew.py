"""Join utilities for skewed data, where one key accounts for a large share of the rows.

One branch can have a third of all members, and one account a third of all lines. The tables they
are joined to grow with the data and cannot be assumed small enough to broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from duesbook.sources.scratch import materialize

# Salt buckets (lanes) are hashed to partitions, so an even distribution needs several per partition.
LANES_PER_PARTITION = 4

# Lookup tables with at most this many rows are broadcast regardless of Spark's size estimate.
MAX_CODES = 100_000

# One task can comfortably sort this many rows of a few hundred bytes each in memory.
ROWS_PER_TASK = 1_000_000


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether every source table in the query plan is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        tables.apply(i).stats().sizeInBytes() <= threshold for i in range(tables.size())
    )


def broadcast_lookup(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table, such as products, if it is small enough.

    Shuffling on a low-cardinality key causes severe skew, and Spark would choose a shuffle join
    whenever it cannot estimate the table's size or automatic broadcasts are disabled.
    """
    is_small = (
        is_broadcastable(lookup_df)
        or lookup_df.limit(MAX_CODES + 1).count() <= MAX_CODES
    )
    return broadcast(lookup_df) if is_small else lookup_df


def shared(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless all of its source tables are small.

    A materialized table also has a known size, which lets later joins broadcast it if it is small.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_repartition(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions. AQE will not coalesce the small ones."""
    return rows.repartition(shuffle_partitions(rows), *columns)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core with at most ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed bytes, which can be a small fraction of the in-memory size.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets needed for a key that accounts for every row."""
    return LANES_PER_PARTITION * shuffle_partitions(rows)


def deterministic_salt(columns: Sequence[str], num_buckets: int | Column) -> Column:
    """Derive a salt from the row's values alone, so a retried task assigns the same salt."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


class HotKeys:
    """Detects hot keys: those with more rows than the average shuffle partition.

    By definition, there are fewer hot keys than partitions. They are computed lazily and cached,
    so both sides of a join use the same set.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], weight: str = "1"):
        self._rows = rows
        self._keys = list(keys)
        self._weight = weight

    @cached_property
    def _fingerprints_by_lanes(self) -> dict[int, list[int]]:
        num_partitions = shuffle_partitions(self._rows)
        # The rollup's grand total sorts first.
        top_keys = (
            self._rows.dropna(subset=self._keys)
            .select(
                xxhash64(*self._keys).alias("fingerprint"),
                expr(f"{self._weight} AS part"),
            )
            .rollup("fingerprint")
            .agg(expr("coalesce(sum(part), 0) AS weight"))
            .orderBy(desc("weight"), asc_nulls_first("fingerprint"))
            .take(num_partitions)
        )
        hashes_by_bucket_count = defaultdict(list)
        for key in top_keys[1:]:
            threshold = max(top_keys[0].weight / num_partitions, 1)
            if key.weight > threshold:
                num_buckets = LANES_PER_PARTITION * 2 ** math.ceil(
                    math.log2(key.weight / threshold)
                )
                hashes_by_bucket_count[num_buckets].append(key.fingerprint)
        return hashes_by_bucket_count

    def __bool__(self) -> bool:
        return bool(self._fingerprints_by_lanes)

    def lanes(self, keys: Sequence[str]) -> Column:
        """Return each key's salt bucket count: proportional to its weight if hot, otherwise 1.

        The key columns must have the same types as those used to detect the hot keys.
        """
        key_hash = f"xxhash64({', '.join(keys)})"
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_buckets}"
            for num_buckets, hashes in self._fingerprints_by_lanes.items()
        )
        return expr(f"CASE {cases} ELSE 1 END" if cases else "1")


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like ``fact_df.join(lookup_df, join_keys, how)``, spreading hot keys across tasks.

    A small lookup table is left for Spark to broadcast. Otherwise, fact rows with hot keys are
    salted and the matching lookup rows are replicated to each salt bucket. Null keys never match,
    so they are salted without replication.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: columns hashed to compute the salt. They should vary among rows with the same key.
        hot: the hot keys, if there is a cheaper source for them than ``fact_df``. They affect only
            partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched copies of hot lookup rows"
        )
    join_keys = list(join_keys)
    if is_broadcastable(lookup_df):
        return fact_df.join(lookup_df, join_keys, how)
    if any(
        fact_df.schema[key].dataType != lookup_df.schema[key].dataType
        for key in join_keys
    ):
        raise TypeError(f"The keys {join_keys} must have the same types on both sides")

    num_buckets = (HotKeys(fact_df, join_keys) if hot is None else hot).lanes(join_keys)
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in join_keys))
    salt = deterministic_salt(
        spread_by, when(has_null_key, salt_bucket_count(fact_df)).otherwise(num_buckets)
    )
    lookup_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df = fact_df.withColumn("_lane", salt)
    return salted_df.join(
        lookup_df.withColumn("_lane", lookup_salts), [*join_keys, "_lane"], how
    ).drop("_lane")
