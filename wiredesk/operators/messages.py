"""Encode and decode articles as unkeyed topic messages: UTF-8 JSON objects with four fields."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright, struct, to_json

from wiredesk.functions.json_text import (
    STRING_TAG,
    parse_json_object,
    extract_json_fields,
    tag_strings,
    decode_utf8,
)
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.schemas import ARTICLE_COLUMNS, ARTICLE_KEYS

# Sort order for messages across partitions: producer timestamp, then partition and offset.
MESSAGE_ORDER = ("sent_at", "msg_partition", "msg_offset")


def encoded_article() -> Column:
    """Encode a row's article columns as a JSON message value, keeping null fields."""
    article = struct(
        *(col(name).alias(key) for name, key in zip(ARTICLE_COLUMNS, ARTICLE_KEYS))
    )
    return to_json(article, {"ignoreNullFields": "false"}).cast("binary")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the `article` struct, which is null unless `msg_value` is a single UTF-8 JSON object."""
    return with_column_evaluated_once(messages, "article", _parse_article())


def expand_article(parsed: DataFrame) -> DataFrame:
    """Flatten the `article` struct into its four columns and drop the raw message key and value."""
    fields = {
        name: col("article")[key] for name, key in zip(ARTICLE_COLUMNS, ARTICLE_KEYS)
    }
    return parsed.withColumns(fields).drop("article", "msg_key", "msg_value")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into four string article columns, all null if it cannot be parsed."""
    return expand_article(parse_messages(messages))


def extract_sent_urls(messages: DataFrame) -> DataFrame:
    """Return `sent_at` and `url` for messages whose URL is a JSON string rather than another type."""
    url = col("article.url")
    tagged_key = f"{STRING_TAG}url"
    tagged = parse_json_object(
        tag_strings(col("msg_value").cast("string")), f"{tagged_key} STRING"
    )
    # Only values that could also be another JSON type need the second, tagged parse.
    is_string = ~url.rlike(r"\A[-0-9\[{tf]") | tagged[tagged_key].startswith(STRING_TAG)
    return (
        parse_messages(messages)
        .where(url.isNotNull() & is_string)
        .select("sent_at", url)
    )


def offset_block() -> Column:
    """Return the index of the small, fixed-size block of consecutive offsets containing a message."""
    return shiftright("msg_offset", 14)


@cache
def _parse_article() -> Column:
    return extract_json_fields(decode_utf8(col("msg_value")), ARTICLE_KEYS)
