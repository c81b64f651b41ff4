"""Topic monitoring: invalid messages, schema drift, offset gaps and ingestion lag."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    percentile_approx,
    struct,
    to_date,
    when,
)

from wiredesk.functions.json_text import is_json, json_member_types, decode_utf8
from wiredesk.functions.times import seconds_between, utc_time, wall_clock
from wiredesk.functions.values import null_if_token, strip_padding, total
from wiredesk.operators.messages import (
    MESSAGE_ORDER,
    decode_messages,
    offset_block,
    parse_messages,
)
from wiredesk.operators.ordered import (
    SLICE,
    with_running_aggregates,
    agg_preceding,
    with_exact_quantiles,
)
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.schemas import ARTICLE_KEYS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages, with payloads, that would load as empty rows, lack a URL or be rejected.

    `reason` is the first match among `empty`, `not_json`, `not_object`, `no_url` and `bad_time`.
    """
    payload_size = coalesce(octet_length("msg_value"), lit(0)).cast("long")
    url, published_at = (
        null_if_token(strip_padding(col("article")[key]))
        for key in ("url", "publishedAt")
    )
    parse_error = when(is_json(decode_utf8(col("msg_value"))), "not_object").otherwise(
        "not_json"
    )
    reason = (
        when(payload_size == 0, "empty")
        .when(col("article").isNull(), parse_error)
        .when(url.isNull(), "no_url")
        .when(published_at.isNotNull() & wall_clock(published_at).isNull(), "bad_time")
    )
    validated = with_column_evaluated_once(parse_messages(messages), "reason", reason)
    return validated.where(col("reason").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        "sent_at",
        payload_size.alias("value_bytes"),
        "reason",
        "msg_value",
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level key and JSON type, and flag conformance to the schema."""
    fields = messages.select(
        "sent_at", inline(json_member_types(decode_utf8(col("msg_value"))))
    )
    value_type = col("value_type")
    json_type = when(value_type.isin("integer", "float"), "number").otherwise(
        value_type
    )
    matches_schema = col("field_name").isin(*ARTICLE_KEYS) & col("json_type").isin(
        "string", "null"
    )
    return (
        fields.groupBy(
            to_date("sent_at").alias("sent_day"),
            "field_name",
            json_type.alias("json_type"),
        )
        .agg(count("*").alias("messages"), F.min("sent_at").alias("first_sent_at"))
        .withColumn("as_declared", matches_schema)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the send times of the adjacent messages."""
    offsets = messages.select(
        "msg_partition", "msg_offset", "sent_at", offset_block().alias(SLICE)
    )
    previous = agg_preceding(F.max, struct("msg_offset", "sent_at"))
    offset = col("msg_offset")
    previous_offset = col("previous.msg_offset")
    return (
        with_running_aggregates(
            offsets, ["msg_partition"], ["msg_offset"], previous=previous
        )
        .where(offset - previous_offset > 1)
        .select(
            "msg_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_messages"),
            col("previous.sent_at").alias("sent_before"),
            col("sent_at").alias("sent_after"),
        )
    )


def first_message_lag_by_source(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag from publication to a URL's first message, per source."""
    earliest = F.min(struct(*MESSAGE_ORDER, "source", "publishedat")).alias("first")
    first_messages = (
        decode_messages(messages)
        .where(col("url").isNotNull())
        .groupBy("url")
        .agg(earliest)
    )
    lag_counts = (
        _with_lag(first_messages.select("first.*")).groupBy("source", "lag").count()
    )

    quantiles = {"median_lag_s": Fraction(1, 2), "p95_lag_s": Fraction(95, 100)}
    return (
        with_exact_quantiles(lag_counts, "source", "lag", "count", quantiles)
        .groupBy("source")
        .agg(
            F.sum("count").alias("articles"),
            total(when(col("lag") < 0, col("count"))).alias("negative_lags"),
            *(F.max(name).alias(name) for name in quantiles),
            F.max("lag").alias("max_lag_s"),
        )
    )


def daily_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of publication-to-send lag using a mergeable sketch."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        _with_lag(decode_messages(messages))
        .groupBy(to_date("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("messages"),
            *(
                estimates[index].alias(f"p{percentile}_lag_s")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def _with_lag(articles: DataFrame) -> DataFrame:
    """Add `lag`, the seconds from UTC publication time to `sent_at`; drop rows where it is null."""
    lag = seconds_between(utc_time(col("publishedat")), col("sent_at"))
    return with_column_evaluated_once(articles, "lag", lag).where(
        col("lag").isNotNull()
    )
