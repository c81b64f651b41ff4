"""Sessionize topic messages by article URL.

Spark's session windows either need a watermark, which drops late messages, or rewrite all sessions
on every batch. Here the session table is the state, and a batch rewrites only affected sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.times import interval_literal, time_bucket
from wiredesk.operators.messages import decode_messages
from wiredesk.operators.reuse import cached
from wiredesk.sources.batches import WITHDRAWN, BatchTable
from wiredesk.streaming.running import create_result_table, start_foreach_batch
from wiredesk.streaming.spans import build_time_range_filter

SESSION_GAP = timedelta(minutes=30)

_SESSION_SCHEMA = (
    "url STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, messages BIGINT, "
    f"{WITHDRAWN} BOOLEAN"
)


def start_url_sessions(
    messages: DataFrame,
    location: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Upsert one row per URL session, in which consecutive messages are at most `gap` apart."""
    session_table = create_result_table(
        messages.sparkSession, location, _SESSION_SCHEMA, ["url", "session_start"]
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df, gap)) as partial_sessions:
            adjacent = _find_adjacent_sessions(session_table, partial_sessions, gap)
            session_table.write(
                batch_id,
                _merge_sessions(partial_sessions, adjacent, gap).sortWithinPartitions(
                    "session_end"
                ),
            )

    message_events = (
        decode_messages(messages).where(col("url").isNotNull()).select("url", "sent_at")
    )
    return start_foreach_batch(message_events, location, upsert_sessions, every)


def _build_partial_sessions(message_events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate messages by URL and time bucket of length `gap`; each group shares a session.

    This reduces even the hottest URL to one row per bucket, few enough for a window function.
    """
    buckets = message_events.groupBy(
        "url", time_bucket(col("sent_at"), gap).alias("slot")
    )
    return buckets.agg(
        F.min("sent_at").alias("session_start"),
        F.max("sent_at").alias("session_end"),
        count("*").alias("messages"),
    ).drop("slot")


def _find_adjacent_sessions(
    session_table: BatchTable, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Read stored sessions that `partial_sessions` could extend, skipping out-of-range Parquet pages."""
    if session_table.last_batch() < 0:
        return partial_sessions.limit(0)
    candidates = session_table.read(
        where=build_time_range_filter(
            partial_sessions, "session_start", "session_end", gap
        )
    )
    return candidates.join(partial_sessions, "url", "semi")


def _merge_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the merged sessions, plus a tombstone for each stored session merged into another."""
    segments = partial_sessions.withColumn("stored", lit(False)).unionAll(
        stored_sessions.withColumn("stored", lit(True))
    )
    start = col("session_start")
    url_window = Window.partitionBy(xxhash64("url"), "url").orderBy(start)
    prev_max_end = F.max("session_end").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        prev_max_end.isNull() | (start > prev_max_end + interval_literal(gap)), start
    )
    sessionized = segments.withColumn("opening", new_session_start).withColumn(
        "opened", F.max("opening").over(url_window)
    )

    # Each segment adds its message count to its merged session. A superseded stored session also
    # emits a zero count under its old key, which becomes the tombstone.
    is_superseded = col("stored") & (start != col("opened"))
    contributions = array(
        struct(col("opened").alias("session_start"), "messages"),
        when(is_superseded, struct(start, lit(0).cast("long").alias("messages"))),
    )
    return (
        sessionized.select("url", "session_end", inline(array_compact(contributions)))
        .groupBy("url", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .withColumn(WITHDRAWN, col("messages") == 0)
    )
