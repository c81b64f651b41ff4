"""Syndication metrics: shared headlines, leader-follower pairs and source influence."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from wiredesk.functions.text import headline
from wiredesk.functions.times import seconds_between, interval_literal
from wiredesk.operators.page_rank import page_rank
from wiredesk.operators.reuse import checkpoint_reliably, with_column_evaluated_once
from wiredesk.operators.skew import with_group_aggregates

# A follower publishes a headline within this interval of its first publisher (the leader).
FOLLOW_WINDOW = timedelta(hours=48)


def find_shared_headlines(articles_df: DataFrame) -> DataFrame:
    """Return headlines published by multiple sources, with their first source and time span."""
    # Grouping sets aggregate by (headline, source) and (headline, url) in a single pass.
    grouped_df = (
        _extract_headlines(articles_df, "url")
        .groupingSets(
            [["headline", "source"], ["headline", "url"]], "headline", "source", "url"
        )
        .agg(F.min("at").alias("at"))
    )
    publication = when(col("source").isNotNull(), struct("at", "source"))
    earliest = F.min(publication)
    latest = F.max(publication)
    return (
        grouped_df.groupBy("headline")
        .agg(
            count("source").alias("sources"),
            count("url").alias("articles"),
            earliest["source"].alias("first_source"),
            earliest["at"].alias("first_published"),
            seconds_between(earliest["at"], latest["at"]).alias("spread_s"),
        )
        .where(col("sources") > 1)
    )


def compute_leader_follower_stats(
    articles_df: DataFrame, max_delay: timedelta = FOLLOW_WINDOW
) -> DataFrame:
    """Return the republished headline count and mean delay in seconds per leader-follower pair."""
    return _aggregate_pickups(_get_first_publications(articles_df), max_delay)


def influence(
    articles_df: DataFrame, max_delay: timedelta = FOLLOW_WINDOW
) -> DataFrame:
    """Compute source PageRank over follower-to-leader edges weighted by headline count."""
    publications_df = _get_first_publications(articles_df)
    edges_df = checkpoint_reliably(
        _aggregate_pickups(publications_df, max_delay).select(
            col("follower").alias("src"),
            col("leader").alias("dst"),
            col("headlines").alias("weight"),
        )
    )
    node_followers_df = edges_df.select(col("dst").alias("node"), "src").unionAll(
        publications_df.select("source", lit(None))
    )
    nodes_df = checkpoint_reliably(
        node_followers_df.groupBy("node").agg(count("src").alias("followers"))
    )
    return (
        page_rank(nodes_df, edges_df)
        .join(nodes_df, "node")
        .select(
            col("node").alias("source"), col("rank").alias("influence"), "followers"
        )
    )


def _extract_headlines(articles_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `headline`, `source` and earliest time `at`, deduplicating before parsing titles."""
    valid_df = articles_df.dropna(subset=["title", "source", "publishedat"])
    deduplicated_df = valid_df.groupBy("title", "source", *extra_cols).agg(
        F.min("publishedat").alias("at")
    )
    headlines_df = with_column_evaluated_once(
        deduplicated_df, "headline", headline("title")
    )
    return headlines_df.where(col("headline") != "").drop("title")


def _get_first_publications(articles_df: DataFrame) -> DataFrame:
    return checkpoint_reliably(
        _extract_headlines(articles_df)
        .groupBy("headline", "source")
        .agg(F.min("at").alias("at"))
    )


def _aggregate_pickups(publications_df: DataFrame, max_delay: timedelta) -> DataFrame:
    with_leader_df = with_group_aggregates(
        publications_df, "headline", ["source"], lead=(F.min, struct("at", "source"))
    )
    follower_ts = col("at")
    leader_ts = col("lead.at")
    return (
        with_leader_df.where(
            (col("source") != col("lead.source"))
            & (follower_ts <= leader_ts + interval_literal(max_delay))
        )
        .groupBy(col("lead.source").alias("leader"), col("source").alias("follower"))
        .agg(
            count("*").alias("headlines"),
            avg(seconds_between(leader_ts, follower_ts)).alias("mean_delay_s"),
        )
    )
