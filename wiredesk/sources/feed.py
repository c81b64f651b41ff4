"""Poll the headline feed and read saved responses."""

import http.client
import os
import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from wiredesk.functions.json_text import decode_utf8
from wiredesk.functions.times import utc_now
from wiredesk.schemas import FEED_RESPONSE_SCHEMA
from wiredesk.sources import storage
from wiredesk.sources.files import stream_files
from wiredesk.sources.folders import list_files, read_files, get_root_folder

KEY_VARIABLE = "WIREDESK_FEED_KEY"
TIMEOUT_SECONDS = 30

_HTTP_HEAD = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})\b.*?\r?\n\r?\n", re.DOTALL)


def read_responses(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read saved responses, one row per poll, from Parquet or JSON Lines."""
    storage.require_exists(spark, location, "saved responses")
    return spark.read.format(file_format).schema(FEED_RESPONSE_SCHEMA).load(location)


def stream_responses(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream saved responses as they arrive in a folder."""
    storage.require_exists(spark, location, "saved responses")
    return stream_files(spark, location, file_format, FEED_RESPONSE_SCHEMA)


def read_reply_files(spark: SparkSession, location: str) -> DataFrame:
    """Read saved responses, one per file, as polls with their `file_path`.

    Each file contains either a full HTTP response, as saved by `curl --include`, or just a body,
    which is treated as status 200. An empty file means the request got no response. Bodies that are
    not valid UTF-8 become null.
    """
    storage.require_exists(spark, location, "saved replies")
    files = list_files(spark, location).select("file_path")
    responses = read_files(
        files,
        get_root_folder(spark, location),
        _parse_response,
        "http_status INT, body BINARY",
    )
    return responses.withColumns(
        {"poll_id": xxhash64("file_path"), "body": decode_utf8(col("body"))}
    )


def build_poll_requests(feeds: DataFrame) -> DataFrame:
    """Build one poll at the current time per distinct (`feed_id`, `country`, `page_size`)."""
    requests = feeds.select(
        "feed_id", "country", "page_size", utc_now().alias("polled_at")
    ).distinct()
    return requests.select(
        xxhash64("*").alias("poll_id"), "feed_id", "polled_at", "country", "page_size"
    )


def fetch_replies(
    polls: DataFrame,
    endpoint: str,
    max_connections: int | None = None,
    key_env_var: str = KEY_VARIABLE,
    timeout_seconds: float = TIMEOUT_SECONDS,
    open_url: Callable = urllib.request.urlopen,
) -> DataFrame:
    """Send one request per poll from the executors, and add `http_status` and `body`.

    `endpoint` is a URL template whose placeholders, such as `{country}` and `{page_size}`, are
    filled from the poll's columns. `{key}` is the API key, which each executor reads from its own
    environment to keep it out of plans, logs and tables. HTTP errors keep their status and body,
    requests with no response get nulls, and bodies that are not valid UTF-8 become null. None of
    these failures affects other polls. At most `max_connections` requests run concurrently.
    Override `open_url` to add headers or a proxy.
    """

    def fetch_partition(batches):
        secret = {"key": os.environ[key_env_var]} if "{key}" in endpoint else {}

        def send_request(poll):
            params = {
                k: urllib.parse.quote(str(v), safe="")
                for k, v in (poll | secret).items()
            }
            try:
                try:
                    response = open_url(
                        endpoint.format(**params), timeout=timeout_seconds
                    )
                except urllib.error.HTTPError as http_error:
                    response = http_error
                with response:
                    return response.status or 200, response.read()
            except (OSError, http.client.HTTPException):
                return None, None

        for batch in batches:
            for index, poll in enumerate(batch.to_pylist()):
                status, body = send_request(poll)
                row = batch.slice(index, 1).append_column(
                    "http_status", pa.array([status], "int32")
                )
                yield row.append_column("body", pa.array([body], "binary"))

    schema = polls.withColumns(
        {"http_status": lit(None).cast("int"), "body": lit(None).cast("binary")}
    ).schema
    max_connections = (
        max_connections or polls.sparkSession.sparkContext.defaultParallelism
    )
    responses = polls.repartition(max_connections, "poll_id").mapInArrow(
        fetch_partition, schema
    )
    return responses.withColumn("body", decode_utf8(col("body")))


def _parse_response(file: pa.NativeFile) -> Iterator[dict]:
    content = file.read()
    if header_match := _HTTP_HEAD.match(content):
        yield {
            "http_status": int(header_match[1]),
            "body": content[header_match.end() :],
        }
    else:
        yield {"http_status": 200, "body": content} if content else {}
