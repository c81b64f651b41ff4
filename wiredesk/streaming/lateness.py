"""Detect late messages relative to the maximum event time seen in their topic partition."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.times import seconds_between, interval_literal
from wiredesk.operators.messages import offset_block
from wiredesk.operators.ordered import SLICE, with_running_aggregates, agg_preceding
from wiredesk.operators.reuse import cached
from wiredesk.sources import storage
from wiredesk.sources.batches import BatchTable
from wiredesk.streaming.running import create_result_table, start_foreach_batch

LATENESS_TOLERANCE = timedelta(minutes=10)

POSITION_SCHEMA = "msg_partition BIGINT, msg_offset BIGINT, sent_at TIMESTAMP_NTZ"
_LATE_MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, newest_before TIMESTAMP_NTZ, late_by_s BIGINT"
)


def with_newest_before(positions: DataFrame) -> DataFrame:
    """Add `newest_before`: the maximum `sent_at` over lower offsets in the same topic partition."""
    sliced = positions.withColumn(SLICE, offset_block())
    preceding_max = agg_preceding(F.max, "sent_at")
    return with_running_aggregates(
        sliced, ["msg_partition"], ["msg_offset"], newest_before=preceding_max
    ).drop(SLICE)


def get_high_water_marks(positions: DataFrame) -> DataFrame:
    """Return one synthetic message per topic partition with its maximum offset and `sent_at`."""
    return positions.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("msg_offset"), F.max("sent_at").alias("sent_at")
    )


def find_late_messages(
    positions: DataFrame, tolerance: timedelta = LATENESS_TOLERANCE
) -> DataFrame:
    """Return messages more than `tolerance` behind their partition's running maximum `sent_at`."""
    sent_at = col("sent_at")
    preceding_max = col("newest_before")
    late_messages = with_newest_before(positions).where(
        sent_at < preceding_max - interval_literal(tolerance)
    )
    return late_messages.withColumn(
        "late_by_s", seconds_between(sent_at, preceding_max)
    )


def start_late_messages(
    messages: DataFrame,
    location: str,
    every: str | None = None,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamingQuery:
    """Append late messages to the result table. Each topic partition must arrive in offset order.

    Keyed state would route a whole partition through one task. Instead, each batch is processed in
    offset blocks, and each partition's high-water mark carries over to the next batch as one
    synthetic message.
    """
    spark = messages.sparkSession
    late_table = create_result_table(spark, location, _LATE_MESSAGE_SCHEMA)
    high_water_marks = BatchTable.create(
        spark, storage.join_path(location, "marks"), POSITION_SCHEMA
    )

    def append_late_messages(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.unionAll(high_water_marks.read_batch(batch_id - 1))
        ) as positions:
            high_water_marks.write(batch_id, get_high_water_marks(positions))
            late_table.write(batch_id, find_late_messages(positions, tolerance))

    positions = messages.select("msg_partition", "msg_offset", "sent_at")
    return start_foreach_batch(positions, location, append_late_messages, every)
