"""Shuffle rows uniformly at random into exactly sized shards, using a single exchange.

Based on Gustedt, "Efficient sampling of random permutations" (2008). In a uniform permutation, the
row counts sent from each input chunk to each output partition follow a multivariate hypergeometric
distribution. That allocation matrix is sampled first. Each chunk then randomly assigns its rows to
partitions according to its row of the matrix, the rows are exchanged, and each partition is
permuted again.

A shard consists of many partitions, so that no task receives a whole shard. An input chunk is a
range of rows in a file, not a Spark partition, so assignments are deterministic across task retries.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, row_number, xxhash64

from duesbook.llm.arrays import lengths_to_offsets
from duesbook.llm.frames import pack_row_struct
from duesbook.operators.skew import salt_bucket_count, shuffle_partitions
from duesbook.sources.scratch import new_scratch_path

_CHUNK_ROWS = 1 << 20


def shuffle_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and apply ``shuffle_table`` to it."""
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return shuffle_table(df.sparkSession, scratch_path, shards, seed)


def shuffle_table(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Read a Parquet table and assign each row a ``shard`` and a ``slot`` in it, both zero-based.

    Every permutation is equally likely, and the result is deterministic for the same files, seed
    and ``spark.sql.shuffle.partitions``. The first shards get one extra row if the rows do not
    divide evenly. Column values are never inspected, so nulls, long texts and duplicate rows are
    treated like any others. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    table = spark.read.parquet(path)
    metadata = table.metadataColumn("_metadata")
    rows = table.select(
        pack_row_struct(table, "shard", "slot"),
        metadata.file_path.alias("path"),
        xxhash64(metadata.file_path).alias("file"),
        metadata.row_index.alias("index"),
    )

    # The driver holds one entry per file, like Spark's file listing, and one per million rows.
    files = sorted(rows.groupBy("path", "file").count().collect())
    file_chunks = [
        np.diff([*range(0, count, _CHUNK_ROWS), count]) for _, _, count in files
    ]
    chunk_offsets = dict(
        zip(
            (file.file for file in files),
            lengths_to_offsets(list(map(len, file_chunks))),
        )
    )
    chunk_sizes = np.concatenate([np.empty(0, np.int64), *file_chunks])
    total_rows = int(chunk_sizes.sum())
    partitions_per_shard = -(-salt_bucket_count(rows) // shards)
    shard_sizes = total_rows // shards + (np.arange(shards) < total_rows % shards)
    partition_sizes = np.diff(
        shard_sizes[:, None]
        * np.arange(partitions_per_shard + 1)
        // partitions_per_shard
    ).ravel()
    broadcast_sizes = spark.sparkContext.broadcast(
        (chunk_offsets, chunk_sizes, partition_sizes)
    )

    @arrow_udf("part int, lot long")
    def assign_partitions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        first_chunk, *marginals = broadcast_sizes.value
        cached_chunk, assignments = None, None
        for file, index in batches:
            file, (chunk, row_offset) = file.dictionary_encode(), divmod(
                index.to_numpy(), _CHUNK_ROWS
            )
            chunk += np.array([first_chunk[f] for f in file.dictionary.to_pylist()])[
                file.indices
            ]
            result = np.empty((2, len(chunk)), np.int64)
            for chunk_id in np.unique(chunk).tolist():
                if chunk_id != cached_chunk:
                    cached_chunk = chunk_id
                    assignments = assign_chunk_rows(*marginals, chunk_id, seed)
                result[:, chunk == chunk_id] = assignments[
                    :, row_offset[chunk == chunk_id]
                ]
            yield pa.StructArray.from_arrays(
                [result[0].astype(np.int32), result[1]], ["part", "lot"]
            )

    shard = f"part DIV {partitions_per_shard}"
    shard_size = f"({total_rows // shards}L + int({shard} < {total_rows % shards}))"
    index_in_partition = (
        row_number().over(Window.partitionBy("part").orderBy("lot")) - 1
    )
    return (
        rows.select("row", assign_partitions("file", "index").alias("dealt"))
        .select("row", "dealt.*")
        .repartitionById(shuffle_partitions(rows), "part")
        .withColumn("place", index_in_partition)
        .selectExpr(
            "row.*",
            f"int({shard}) AS shard",
            f"{shard_size} * (part % {partitions_per_shard}) DIV {partitions_per_shard} + place AS slot",
        )
    )


def assign_chunk_rows(
    chunk_sizes: np.ndarray, partition_sizes: np.ndarray, chunk_id: int, seed: int
) -> np.ndarray:
    """Return the target partition and a random sort key for each row of a chunk."""
    counts = sample_allocation_row(chunk_sizes, partition_sizes, chunk_id, seed)
    rng = np.random.default_rng([seed, chunk_id, chunk_id + 1])
    partition_ids = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    return np.stack([partition_ids, rng.integers(2**63, size=len(partition_ids))])


def sample_allocation_row(
    chunk_sizes: np.ndarray, partition_sizes: np.ndarray, chunk_id: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one chunk sends to each partition.

    The chunk range is bisected repeatedly, and each split is sampled with its own seed, so all
    tasks agree on the allocation matrix without materializing it.
    """
    low = 0
    high = len(chunk_sizes)
    counts = partition_sizes
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_hypergeometric(rng, counts, int(chunk_sizes[low:mid].sum()))
        low, high, counts = (
            (low, mid, left_counts)
            if chunk_id < mid
            else (mid, high, counts - left_counts)
        )
    return counts


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the count per category when ``sample_size`` items are drawn without replacement.

    NumPy's sampler is limited to a billion items. This one runs a Bernoulli trial per item, then
    repeats to add or remove items until the sample size is reached. Every step treats all items
    equally, so the distribution is exact.
    """
    drawn = np.zeros_like(population)
    while shortfall := sample_size - int(drawn.sum()):
        pool = population - drawn if shortfall > 0 else drawn
        drawn = drawn + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return drawn
