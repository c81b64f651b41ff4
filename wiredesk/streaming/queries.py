"""Run each streaming job on the available data in a dataset folder and return its result table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiredesk.sources.dataset import read_table, stream_table
from wiredesk.sources.storage import create_scratch_folder
from wiredesk.streaming.alerts import start_keyword_alerts
from wiredesk.streaming.articles import start_latest_articles, start_new_versions
from wiredesk.streaming.bounded import start_bounded_volume
from wiredesk.streaming.delivery import start_poll_delivery
from wiredesk.streaming.lateness import start_late_messages
from wiredesk.streaming.running import await_queries, open_result_table
from wiredesk.streaming.sessions import start_url_sessions
from wiredesk.streaming.volume import start_breaking_headlines, start_hourly_volume


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article version once, dropping the duplicates republished by every poll."""
    return _run_to_completion(start_new_versions, _stream_messages(spark, data_dir))


def stream_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each article on the topic."""
    return _run_to_completion(start_latest_articles, _stream_messages(spark, data_dir))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message and article counts per source category."""
    source_directory = read_table(spark, data_dir, "source_directory")
    return _run_to_completion(
        start_hourly_volume, _stream_messages(spark, data_dir), source_directory
    )


def stream_bounded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watermarked hourly counts, with messages that arrived too late counted separately."""
    source_directory = read_table(spark, data_dir, "source_directory")
    messages = read_table(spark, data_dir, "topic_messages", for_parsing=False)
    start_job = partial(
        start_bounded_volume,
        partitions=messages.select("msg_partition").distinct().count(),
    )
    return _run_to_completion(
        start_job, _stream_messages(spark, data_dir), source_directory
    )


def stream_breaking_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines published by at least three sources within a one-hour sliding window."""
    return _run_to_completion(
        start_breaking_headlines, _stream_messages(spark, data_dir)
    )


def stream_url_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions per URL: the periods in which an article keeps reappearing on the topic."""
    return _run_to_completion(start_url_sessions, _stream_messages(spark, data_dir))


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrive over ten minutes behind their partition's maximum event time."""
    messages = stream_table(spark, data_dir, "topic_messages", for_parsing=False)
    return _run_to_completion(start_late_messages, messages)


def stream_poll_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetched article was published before the next poll was due."""
    responses = stream_table(spark, data_dir, "feed_responses")
    return _run_to_completion(
        start_poll_delivery, responses, _stream_messages(spark, data_dir)
    )


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per watched phrase and matching article."""
    rules = read_table(spark, data_dir, "alert_rules")
    return _run_to_completion(
        start_keyword_alerts, _stream_messages(spark, data_dir), rules
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _run_to_completion(
    start_job: Callable[..., StreamingQuery], *inputs: DataFrame
) -> DataFrame:
    spark = inputs[0].sparkSession
    location = create_scratch_folder(spark, "live")
    await_queries(start_job(*inputs, location))
    return open_result_table(spark, location).read()
