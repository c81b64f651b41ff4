"""Live tables that deduplicate articles, which are republished on every poll while still listed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from wiredesk.operators.messages import MESSAGE_ORDER, decode_messages
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.streaming.distinct import deduplicate_stream
from wiredesk.streaming.running import start_live_table


def start_new_versions(
    messages: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append each article version once, dropping duplicates no matter how late they arrive.

    A version is a distinct combination of decoded title, source, timestamp string and non-null URL.
    """
    articles_df = (
        decode_messages(messages).where(col("url").isNotNull()).select(*ARTICLE_COLUMNS)
    )
    return start_live_table(deduplicate_stream(articles_df), location, [], every)


def start_latest_articles(
    messages: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per URL with its latest message, first and last seen times, and message count.

    Messages are ordered by producer timestamp, so a late arrival never overwrites a newer message.
    """
    grouped_by_url = (
        decode_messages(messages).where(col("url").isNotNull()).groupBy("url")
    )
    latest_df = grouped_by_url.agg(
        F.max(struct(*MESSAGE_ORDER, "title", "source", "publishedat")).alias("newest"),
        F.min("sent_at").alias("first_seen"),
        count("*").alias("messages"),
    ).select(
        "url",
        "newest.title",
        "newest.source",
        "newest.publishedat",
        "first_seen",
        col("newest.sent_at").alias("last_seen"),
        "messages",
    )
    return start_live_table(latest_df, location, ["url"], every)
