"""Monitoring queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.monitoring import loads, polls, quality, topic
from wiredesk.operators.reuse import materialize_to_parquet
from wiredesk.sources.dataset import read_stage, read_table, read_tables
from wiredesk.sources.storage import join_path, create_scratch_folder


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poll failures by type and articles returned, per country and day."""
    return polls.summarize_daily_health(read_table(spark, data_dir, "feed_responses"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage intervals of each feed."""
    return polls.find_outages(read_table(spark, data_dir, "feed_responses"))


def poll_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and previously seen URLs in each poll."""
    return polls.count_new_urls(read_table(spark, data_dir, "feed_responses"))


def feed_poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new URLs per feed to show which feeds are polled too often or too rarely."""
    return polls.summarize_feed_yield(read_table(spark, data_dir, "feed_responses"))


def headline_list_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's listing streaks per feed, with the best rank reached."""
    return polls.find_listing_streaks(read_table(spark, data_dir, "feed_responses"))


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw payloads, and list them with the failure reason."""
    invalid = topic.find_invalid_messages(read_table(spark, data_dir, "topic_messages"))
    return materialize_to_parquet(
        invalid, join_path(create_scratch_folder(spark, "dead-letters"), "quarantine")
    ).drop("msg_value")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send each day."""
    return topic.profile_message_fields(read_table(spark, data_dir, "topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges that a replay skips."""
    return topic.find_offset_gaps(
        read_table(spark, data_dir, "topic_messages", for_parsing=False)
    )


def ingest_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag from publication to the topic, per source."""
    return topic.first_message_lag_by_source(
        read_table(spark, data_dir, "topic_messages")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of the lag from publication to message send time."""
    return topic.daily_lag_quantiles(read_table(spark, data_dir, "topic_messages"))


def load_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and error counts for each past load."""
    return loads.aggregate_load_results(read_table(spark, data_dir, "load_results"))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are pending, loaded, reloaded or no longer staged, per table."""
    stage = read_stage(spark, data_dir, for_parsing=False)
    return loads.get_file_load_status(stage, read_table(spark, data_dir, "load_ledger"))


def stage_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files restaged under a new path, and count the rows that loading them would duplicate."""
    return loads.find_duplicate_files(read_stage(spark, data_dir))


def load_zone_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose timestamps shift when the load drops their time zone."""
    return loads.summarize_timezone_shifts(read_stage(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile URL counts across the feed, topic, stage and table."""
    responses, messages, articles = read_tables(
        spark, data_dir, "feed_responses", "topic_messages", "news_articles"
    )
    return loads.reconcile_url_counts(
        responses, messages, read_stage(spark, data_dir), articles
    )


def news_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the news table's duplicates, missing values and time range by source."""
    return quality.profile_sources(
        *read_tables(spark, data_dir, "news_articles", "source_directory")
    )


def report_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's join cardinality and match status for each URL."""
    return quality.audit_join_cardinality(
        *read_tables(spark, data_dir, "extract_lines", "news_articles")
    )


def report_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract URLs that the report drops but that match the table after canonicalization."""
    return quality.find_url_near_matches(
        *read_tables(spark, data_dir, "extract_lines", "news_articles")
    )


def report_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title, source and timestamp conflicts between the extract and the table, per source."""
    return quality.count_field_conflicts(
        *read_tables(spark, data_dir, "extract_lines", "news_articles")
    )
