"""Streaming counts over `sent_at` windows. No watermark is set, so late messages are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.text import headline
from wiredesk.operators.articles import with_source_details
from wiredesk.operators.messages import decode_messages
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.streaming.distinct import compute_running_counts
from wiredesk.streaming.running import start_live_table


def start_hourly_volume(
    messages: DataFrame, directory: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Count messages, distinct URLs and null URLs per hourly tumbling window and source category."""
    articles = decode_messages(messages).select(
        "msg_offset", "sent_at", "source", "url"
    )
    windowed = with_source_details(articles, directory, "category").select(
        F.window("sent_at", "1 hour")["start"].alias("window_start"), "category", "url"
    )
    keys = ["window_start", "category"]
    counts = compute_running_counts(windowed, keys, "url").select(
        *keys,
        col("rows").alias("messages"),
        col("distinct").alias("articles"),
        col("missing").alias("without_url"),
    )
    return start_live_table(counts, location, keys, every)


def start_breaking_headlines(
    messages: DataFrame,
    location: str,
    every: str | None = None,
    min_sources: int = 3,
    window: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert headlines published by at least `min_sources` sources within one sliding window."""
    with_source = decode_messages(messages).where(col("source").isNotNull())
    with_headline = with_column_evaluated_once(
        with_source, "headline", headline("title")
    ).where(col("headline") != "")
    windowed = with_headline.select(
        F.window("sent_at", window, slide)["start"].alias("window_start"),
        "headline",
        "source",
    )
    keys = ["window_start", "headline"]
    counts = compute_running_counts(windowed, keys, "source").select(
        *keys, col("distinct").alias("sources"), col("rows").alias("messages")
    )
    # Counts only increase, so a row that has reached the threshold never has to be retracted.
    return start_live_table(
        counts.where(col("sources") >= min_sources), location, keys, every
    )
