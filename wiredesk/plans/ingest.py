"""Ingestion job: poll the feed, save the responses and publish their articles."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiredesk.operators.messages import encoded_article
from wiredesk.operators.polls import (
    validate_polls,
    extract_poll_articles,
    summarize_validated_polls,
)
from wiredesk.operators.reuse import cached
from wiredesk.sources import storage
from wiredesk.sources.batches import BatchTable
from wiredesk.sources.feed import build_poll_requests, fetch_replies
from wiredesk.sources.topic import Topic
from wiredesk.streaming.running import await_queries, start

_OUTCOME_SCHEMA = (
    "poll_id BIGINT, status_code INT, status STRING, failed_step STRING, articles_sent BIGINT, "
    "message STRING"
)
# Matches Spark's job cancellation errors. These are not outages: the batch is retried on restart.
_CANCELLATION_PATTERN = re.compile(
    r"Job \d+ cancelled|InterruptedException|SparkContext"
)


class _PublishResult(NamedTuple):
    """The next offset per partition after a batch, plus the batch's draft ID or error message."""

    next_offsets: Sequence[int] = ()
    draft: str | None = None
    error: str | None = None


def poll_feeds(
    feeds: DataFrame, endpoint: str, output_path: str, connections: int | None = None
) -> None:
    """Poll each configured feed once and append the response or failure to `output_path`."""
    fetch_replies(build_poll_requests(feeds), endpoint, connections).write.parquet(
        output_path, mode="append"
    )


def build_article_messages(
    validated_polls: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Build one message per article of each valid poll, with the poll ID and the article's rank."""
    return extract_poll_articles(validated_polls, page_size).select(
        "poll_id",
        "list_rank",
        col("polled_at").alias("sent_at"),
        encoded_article().alias("msg_value"),
    )


def publish_polls(
    responses: DataFrame, topic: Topic, state_dir: str, page_size: int | None = None
) -> DataFrame:
    """Publish the articles from new polls in the `responses` stream and return the outcome log.

    Each poll is validated once and logged under `state_dir`. Its `failed_step` is `fetch` if the
    response was invalid, or `publish` if its batch could not be written to the topic. Failed polls
    are not retried and do not block other polls. Success is logged only after publishing.
    """
    spark = responses.sparkSession
    outcome_log = BatchTable.create(
        spark, storage.join_path(state_dir, "poll_outcomes"), _OUTCOME_SCHEMA
    )

    def read_result(batch_id: int) -> _PublishResult | None:
        result_dir = storage.join_path(state_dir, "receipts", str(batch_id))
        commit_note = storage.read_commit_note(spark, result_dir)
        return None if commit_note is None else _PublishResult(*json.loads(commit_note))

    def prepare_batch(validated_polls: DataFrame, batch_id: int) -> _PublishResult:
        offsets = (read_result(batch_id - 1) or _PublishResult()).next_offsets
        draft_id = uuid.uuid4().hex
        messages = build_article_messages(validated_polls, page_size)
        try:
            result = _PublishResult(
                topic.prepare(messages, draft_id, offsets), draft_id
            )
        except (Py4JJavaError, PySparkException) as error:
            cause = str(getattr(error, "java_exception", error)).partition("\n")[0]
            if _CANCELLATION_PATTERN.search(cause):
                raise
            result = _PublishResult(
                offsets, error=f"the topic could not be written: {cause}"
            )
        result_dir = storage.join_path(state_dir, "receipts", str(batch_id))
        storage.commit_with_note(spark, result_dir, json.dumps(result))
        return result

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_polls(batch_df)) as validated_polls:
            # A batch replayed after a restart reuses the result of its first attempt.
            result = read_result(batch_id) or prepare_batch(validated_polls, batch_id)
            if result.draft:
                topic.release(spark, result.draft)
            outcome_log.write(
                batch_id, summarize_validated_polls(validated_polls, result.error)
            )

    writer = responses.writeStream.foreachBatch(publish_batch)
    await_queries(start(writer, storage.join_path(state_dir, "publishing")))
    return outcome_log.read()
