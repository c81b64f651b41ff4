"""Watermarked hourly counts that evict URL deduplication state for closed windows.

Spark's built-in watermark is global and advances only between micro-batches, so the rows it drops
depend on batch boundaries. This module uses per-partition watermarks that advance per message.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hour,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.times import timestamp_ntz_literal, interval_literal
from wiredesk.operators.articles import with_source_details
from wiredesk.operators.messages import decode_messages
from wiredesk.operators.reuse import cached
from wiredesk.sources import storage
from wiredesk.sources.batches import BatchTable
from wiredesk.streaming.lateness import (
    POSITION_SCHEMA,
    get_high_water_marks,
    with_newest_before,
)
from wiredesk.streaming.running import create_result_table, start_foreach_batch
from wiredesk.streaming.spans import build_time_range_filter

ALLOWED_LATENESS = timedelta(minutes=10)

_HOUR = timedelta(hours=1)
_KEY_COLUMNS = ["window_start", "category"]
_COUNT_COLUMNS = ["messages", "articles", "without_url", "late_messages"]
_WINDOW_KEY_SCHEMA = "window_start TIMESTAMP_NTZ, category STRING"


def start_bounded_volume(
    messages: DataFrame,
    directory: DataFrame,
    location: str,
    partitions: int,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Count messages and articles per hourly tumbling window and category.

    `partitions` is the topic's partition count, and each partition must arrive in offset order. A
    message is late if its window ended at least `lateness` before the maximum event time previously
    seen in its partition. Late messages are counted separately and stored with their raw payload in
    the `too_late` table. A window's URL state is evicted once it has closed in every partition.
    """
    spark = messages.sparkSession
    counts_schema = ", ".join(
        [_WINDOW_KEY_SCHEMA, *(f"{name} BIGINT" for name in _COUNT_COLUMNS)]
    )
    counts_table = create_result_table(spark, location, counts_schema, _KEY_COLUMNS)
    high_water_table, late_table, url_state_table = (
        BatchTable.create(spark, storage.join_path(location, name), schema)
        for name, schema in (
            ("marks", POSITION_SCHEMA),
            ("too_late", f"{POSITION_SCHEMA}, msg_value BINARY"),
            ("open_urls", f"{_WINDOW_KEY_SCHEMA}, url STRING"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        positions_df = batch_df.withColumn("is_new", lit(True)).unionByName(
            high_water_table.read_batch(batch_id - 1), allowMissingColumns=True
        )
        with cached(_flag_late_messages(positions_df, lateness)) as flagged_df:
            high_water_table.write(batch_id, get_high_water_marks(flagged_df))
            late_table.write(batch_id, flagged_df.where("is_new AND is_late"))
            decoded_df = decode_messages(flagged_df.where("is_new")).drop(
                "title", "publishedat"
            )
            url_counts_df = _count_messages_by_url(
                with_source_details(decoded_df, directory, "category"),
                url_state_table,
                batch_id,
            )
            with cached(url_counts_df) as cached_counts_df:
                is_open = _is_window_open(
                    high_water_table.read_batch(batch_id), partitions, lateness
                )
                seen_urls_df = cached_counts_df.where(
                    "url IS NOT NULL AND (is_known OR messages > 0)"
                )
                url_state_table.write(batch_id, seen_urls_df.where(is_open))
                counts_table.write(
                    batch_id, _add_batch_counts(counts_table, cached_counts_df)
                )

    return start_foreach_batch(messages, location, process_batch, every)


def _flag_late_messages(positions_df: DataFrame, lateness: timedelta) -> DataFrame:
    window_start = to_date("sent_at").cast("timestamp_ntz") + hour(
        "sent_at"
    ) * interval_literal(_HOUR)
    is_late = window_start + interval_literal(_HOUR) <= col(
        "newest_before"
    ) - interval_literal(lateness)
    return with_newest_before(positions_df).withColumns(
        {"window_start": window_start, "is_late": is_late.eqNullSafe(True)}
    )


def _count_messages_by_url(
    batch_df: DataFrame, url_state_table: BatchTable, batch_id: int
) -> DataFrame:
    """Count the batch's messages per window, category and URL, flagging keys from earlier batches."""
    previous_urls_df = url_state_table.read_batch(batch_id - 1).withColumn(
        "is_late", lit(None)
    )
    return (
        batch_df.select(previous_urls_df.columns)
        .union(previous_urls_df)
        .groupBy(*_KEY_COLUMNS, "url")
        .agg(
            count_if(~col("is_late")).alias("messages"),
            count_if("is_late").alias("late_messages"),
            bool_or(col("is_late").isNull()).alias("is_known"),
        )
    )


def _is_window_open(
    high_water_df: DataFrame, partitions: int, lateness: timedelta
) -> Column:
    partitions_seen, min_high_water = high_water_df.agg(
        count("*"), F.min("sent_at")
    ).first()
    if partitions_seen < partitions or min_high_water is None:
        return lit(True)
    return col("window_start") + interval_literal(_HOUR) > timestamp_ntz_literal(
        min_high_water
    ) - interval_literal(lateness)


def _add_batch_counts(counts_table: BatchTable, url_counts_df: DataFrame) -> DataFrame:
    """Return the stored totals plus the batch's counts for each window and category in the batch."""
    has_url = col("url").isNotNull()
    increments_df = url_counts_df.where("messages + late_messages > 0").withColumns(
        {
            "articles": (has_url & ~col("is_known") & (col("messages") > 0)).cast(
                "long"
            ),
            "without_url": when(has_url, 0).otherwise(col("messages")),
        }
    )
    increments_df = increments_df.select(
        *_KEY_COLUMNS, *_COUNT_COLUMNS, lit(True).alias("changed")
    )
    existing_df = counts_table.read(
        where=build_time_range_filter(
            increments_df, "window_start", "window_start", timedelta()
        )
    )
    return (
        increments_df.union(existing_df.withColumn("changed", lit(False)))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            bool_or("changed").alias("changed"),
        )
        .where("changed")
    )
