"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from duesbook.operators.skew import salt_bucket_count

RANDOM_SPAN = 2**62

# Bloom filter sizing: keys per 64-bit word, and a size cap that keeps it safe to broadcast.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 21


def pack_row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns.

    Columns named in ``exclude`` (lowercase), which the operator is going to add, are omitted.
    """
    columns = [name for name in df.columns if name.lower() not in exclude]
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in columns)).alias(
        "row"
    )


def random_position(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in ``[0, RANDOM_SPAN)``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 2)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose ``key`` may be in ``lookup_df`` and the rest.

    Use this Bloom filter ahead of an exact join, with a materialized ``lookup_df``. It has no false
    negatives and a false positive rate of about 1%, which rises once the filter hits its size cap.
    The exact join must not be a semi or anti join, which Spark would push below the filter.
    """
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = expr(f"pmod(xxhash64({key}), {num_words}) AS word")
    mask_sql = " | ".join(
        f"shiftleft(1L, pmod(hash({key}, {i}), 64))" for i in range(3)
    )
    bloom_df = lookup_df.groupBy(word_index).agg(expr(f"bit_or({mask_sql}) AS bits"))
    probed_df = df.select("*", word_index).join(broadcast(bloom_df), "word", "left")
    may_match = expr(f"bits = (bits | {mask_sql})")
    candidate_df = probed_df.filter(may_match)
    unmatched_df = probed_df.filter(isnull("bits") | ~may_match)
    return candidate_df.select(df.columns), unmatched_df.select(df.columns)


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    span: int = RANDOM_SPAN,
    weight: str = "1",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per group (by default a 0-based rank).

    Rows are ordered by ``position``, which should be uniformly distributed from 0 to ``span``.
    That range is split into buckets that are pre-aggregated, so no task sorts a whole group, and
    the result does not depend on the number of partitions. The input is scanned twice.
    """
    df = df.withColumn(
        "stretch", expr(f"position DIV {span // salt_bucket_count(df) + 1}")
    )
    bucket_keys = [*group_by, "stretch"]

    def exclusive_sum(
        value_sql: str, partition_by: Sequence[str], *order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_total = F.sum(expr(value_sql)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - expr(value_sql)

    bucket_offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(expr(f"sum({weight}) AS total"))
        .select(
            *bucket_keys, exclusive_sum("total", group_by, "stretch").alias("before")
        )
    )
    return (
        df.join(bucket_offsets_df, bucket_keys)
        .withColumn(
            "before",
            col("before") + exclusive_sum(weight, bucket_keys, "position", *ties),
        )
        .drop("stretch")
    )
