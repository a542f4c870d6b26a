"""Write a stream to a result store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duesbook.sources.folders import Folder
from duesbook.sources.store import StoreTransaction, MissingResultError, ResultStore

_CHECKPOINT = "_checkpoint"

# Split a large backlog into several batches, so an interruption does not lose all progress.
FILES_PER_BATCH = 1000

# Without watermarks, state grows with the data, so keep it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_stream_store(
    spark: SparkSession, store_dir: str | None, job: str
) -> ResultStore:
    """Open the job's store at ``<store_dir>/<job>``, or in a new scratch directory if unset."""
    return ResultStore(spark, f"{store_dir}/{job}" if store_dir else None)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for the state store settings that the session has not set."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_batches(
    stream: DataFrame,
    store: ResultStore,
    process_batch: Callable[[StoreTransaction, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on all available input, committing its writes after each batch.

    The checkpoint is kept in the store, and each commit records its batch id. A batch that Spark
    replays after a restart is therefore detected and not applied twice.
    """
    if store.last_batch >= 0 and not Folder(store.spark, store.root).has(_CHECKPOINT):
        raise MissingResultError(
            f"{store.root} has lost its {_CHECKPOINT}; start over in a new store"
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch:
            # A replayed batch must still be computed, or the streaming state would not advance.
            batch.count()
            return
        with store.publish(batch_id) as txn:
            process_batch(txn, batch)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{store.root}/{_CHECKPOINT}")
        .trigger(availableNow=True)
    )
    with _use_state_store_defaults(store.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
