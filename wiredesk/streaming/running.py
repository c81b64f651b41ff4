"""Helpers for starting, awaiting and stopping streaming queries.

Every job takes `every`, a trigger interval such as `"1 minute"`. If set, the job runs until it is
stopped. Otherwise it processes the available data and terminates, which suits scheduled runs.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wiredesk.sources import storage
from wiredesk.sources.batches import BatchTable

# Late messages are never dropped, so state is never evicted and must be kept off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint_path`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(*queries):
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the context exits."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def create_result_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    keys: Sequence[str] = (),
) -> BatchTable:
    """Create the result table for the streaming job at `location`."""
    return BatchTable.create(spark, storage.join_path(location, "result"), schema, keys)


def open_result_table(spark: SparkSession, location: str) -> BatchTable:
    """Open the result table of the job at `location`. It is safe to read while the job runs."""
    return BatchTable.open(spark, storage.join_path(location, "result"))


def start_foreach_batch(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with _use_default_settings(stream.sparkSession, _STATE_STORE_DEFAULTS):
        return start(writer, storage.join_path(location, "checkpoint"), every)


def start_live_table(
    updates: DataFrame, location: str, keys: Sequence[str], every: str | None
) -> StreamingQuery:
    """Upsert a stream's rows by `keys`, or append them if there are no keys, exactly once."""
    table = create_result_table(updates.sparkSession, location, updates.schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.write(batch_id, batch_df):
            # A replayed batch must still be computed, or its state would not be committed.
            batch_df.write.format("noop").mode("overwrite").save()

    return start_foreach_batch(updates, location, write_batch, every)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
