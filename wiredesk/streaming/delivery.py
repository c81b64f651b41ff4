"""Verify that each fetched article was delivered to the topic before the next poll.

A stream-stream outer join would require a watermark, and would match every poll of a hot URL with
every message in range. Instead, both streams are unioned into one event timeline per URL, so each
poll event only needs to look up the next message.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.times import interval_literal, time_bucket
from wiredesk.operators.messages import extract_sent_urls
from wiredesk.operators.ordered import agg_following, with_running_aggregates
from wiredesk.operators.polls import get_successful_polls, distinct_article_urls
from wiredesk.sources import storage
from wiredesk.sources.batches import BatchTable
from wiredesk.streaming.running import create_result_table, start_foreach_batch
from wiredesk.streaming.spans import build_time_range_filter

DELIVERY_DEADLINE = timedelta(minutes=10)

# `poll_id` is set for poll events (a poll returned the URL) and null for message events.
_EVENT_SCHEMA = "url STRING, at TIMESTAMP_NTZ, poll_id BIGINT"
_DELIVERY_SCHEMA = (
    "poll_id BIGINT, url STRING, polled_at TIMESTAMP_NTZ, first_sent_at TIMESTAMP_NTZ, "
    "delivered BOOLEAN"
)


def start_poll_delivery(
    responses: DataFrame,
    messages: DataFrame,
    location: str,
    every: str | None = None,
    deadline: timedelta = DELIVERY_DEADLINE,
) -> StreamingQuery:
    """Upsert one row per successful poll and URL, with the first message sent within `deadline`.

    Either stream may lag the other by any amount; rows are updated as it catches up.
    """
    spark = messages.sparkSession
    delivery_table = create_result_table(
        spark, location, _DELIVERY_SCHEMA, ["poll_id", "url"]
    )
    event_table = BatchTable.create(
        spark, storage.join_path(location, "events"), _EVENT_SCHEMA
    )

    def upsert_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        event_table.write(batch_id, batch_df.distinct().sortWithinPartitions("at"))
        new_events = event_table.read_batch(batch_id)
        events = (
            new_events
            if batch_id == 0
            else _get_affected_events(new_events, event_table, deadline)
        )
        delivery_table.write(batch_id, _match_deliveries(events, deadline))

    poll_events = get_successful_polls(responses).select(
        explode(distinct_article_urls()).alias("url"),
        col("polled_at").alias("at"),
        "poll_id",
    )
    message_events = extract_sent_urls(messages).select(
        "url", col("sent_at").alias("at")
    )
    events = poll_events.unionByName(message_events, allowMissingColumns=True)
    return start_foreach_batch(events, location, upsert_deliveries, every)


def _get_affected_events(
    new_events: DataFrame, event_table: BatchTable, deadline: timedelta
) -> DataFrame:
    """Return the poll events that `new_events` can affect, plus all their candidate messages.

    With time buckets of length `deadline`, a poll event can only match a message in its own bucket
    or the next.
    """
    candidates = event_table.read(
        where=build_time_range_filter(new_events, "at", "at", 2 * deadline)
    )
    bucket = time_bucket(col("at"), deadline)
    bucket_lookups = [(-1, False), (0, False), (-1, True), (0, True), (1, True)]
    key_structs = [
        struct((bucket + offset).alias("slot"), lit(is_message).alias("is_message"))
        for offset, is_message in bucket_lookups
    ]
    affected_keys = new_events.select("url", inline(array(*key_structs))).distinct()
    bucketed = candidates.withColumns(
        {"slot": bucket, "is_message": col("poll_id").isNull()}
    )
    return bucketed.join(affected_keys, affected_keys.columns, "semi").select(
        *new_events.columns
    )


def _match_deliveries(events: DataFrame, deadline: timedelta) -> DataFrame:
    event_time = col("at")
    is_message = col("is_message")
    with_next_sent = with_running_aggregates(
        events.withColumn("is_message", col("poll_id").isNull()),
        ["url"],
        # On timestamp ties, the message sorts after the poll event so that it counts as a match.
        ["at", "is_message", "poll_id"],
        next_sent=agg_following(F.min, when(is_message, event_time)),
    )
    first_sent_at = when(
        col("next_sent") <= event_time + interval_literal(deadline), col("next_sent")
    )
    return with_next_sent.where(~is_message).select(
        "poll_id",
        "url",
        event_time.alias("polled_at"),
        first_sent_at.alias("first_sent_at"),
        first_sent_at.isNotNull().alias("delivered"),
    )
