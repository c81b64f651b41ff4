"""Dashboard queries over a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wiredesk.analytics import search, sketches, stories, syndication, volume, words
from wiredesk.sources.dataset import read_table, read_tables
from wiredesk.sources.warehouse import create_scratch_warehouse

CADENCE_AS_OF = datetime(2025, 4, 28)


def source_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's daily article count, day-over-day change and 7-day moving average."""
    return volume.compute_daily_volume(_read_articles(spark, data_dir))


def volume_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a source published at least three times its prior 7-day average."""
    return volume.detect_spikes(_read_articles(spark, data_dir))


def top_sources_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by article count for each week."""
    return volume.rank_weekly_sources(_read_articles(spark, data_dir))


def publishing_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts by source category, day of week and hour."""
    return volume.build_heatmap(
        *read_tables(spark, data_dir, "news_articles", "source_directory")
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return news table totals for drill-down by category, country and source."""
    return volume.build_coverage_rollup(
        *read_tables(spark, data_dir, "news_articles", "source_directory")
    )


def source_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = CADENCE_AS_OF
) -> DataFrame:
    """Return each source's publishing cadence and whether it is inactive."""
    return volume.compute_cadence(_read_articles(spark, data_dir), as_of)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending headline words for each day."""
    return words.find_trending_words(_read_articles(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent headline words for a word cloud."""
    return words.find_frequent_words(_read_articles(spark, data_dir))


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines published by multiple sources, with the first source of each."""
    return syndication.find_shared_headlines(_read_articles(spark, data_dir))


def source_lead_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the republished headline count and mean delay per leader-follower pair."""
    return syndication.compute_leader_follower_stats(_read_articles(spark, data_dir))


def source_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's PageRank in the headline syndication graph."""
    return syndication.influence(_read_articles(spark, data_dir))


def headline_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant headlines for each alert rule's phrase."""
    return search.search_titles(
        *read_tables(spark, data_dir, "news_articles", "alert_rules")
    )


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate headlines from all sources into stories."""
    return stories.cluster_titles(_read_articles(spark, data_dir))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per source and merge them to estimate distinct articles per period."""
    daily_sketches_df = sketches.build_daily_sketches(_read_articles(spark, data_dir))
    return sketches.estimate_distinct_urls_by_period(
        create_scratch_warehouse(spark).store("daily_url_sketches", daily_sketches_df)
    )


def approx_country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the URL overlap between the headline feeds of each pair of countries."""
    return sketches.estimate_country_overlap(
        read_table(spark, data_dir, "feed_responses")
    )


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")
