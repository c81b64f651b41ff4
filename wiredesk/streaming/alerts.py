"""Keyword alerts for the phrases that dashboard users subscribe to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    current_timestamp,
    explode,
    length,
    size,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.text import distinct_words
from wiredesk.operators.messages import MESSAGE_ORDER, decode_messages
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.operators.skew import join_dimension
from wiredesk.streaming.running import start_live_table


def match_rules(articles_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each decoded message with the `rule_id` of every rule that it matches.

    A rule matches if the title contains every word of its phrase and its source is null or equals
    the message's. The join key is the rule's longest word, which tends to be the most selective, so
    each message is compared only with rules keyed by a word in its title.
    """
    phrase_words = distinct_words("phrase")
    longest_word = array_max(
        transform(phrase_words, lambda w: struct(length(w), w.alias("word")))
    )
    keyed_rules_df = rules.select(
        "rule_id",
        longest_word["word"].alias("word"),
        phrase_words.alias("phrase_words"),
        col("source").alias("watched"),
    )
    tokenized_df = with_column_evaluated_once(
        articles_df, "words", distinct_words("title")
    )
    candidates_df = join_dimension(
        tokenized_df.withColumn("word", explode("words")),
        keyed_rules_df,
        "word",
        "inner",
        MESSAGE_ORDER,
    )
    return candidates_df.where(
        (col("watched").isNull() | (col("watched") == col("source")))
        & (size(array_except("phrase_words", "words")) == 0)
    ).select("rule_id", *articles_df.columns)


def start_keyword_alerts(
    messages: DataFrame, rules: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per rule and URL, based on the earliest matching message.

    Later matches produce no output. A late-arriving message with an earlier send time updates the
    existing alert instead of creating a duplicate.
    """
    articles_df = decode_messages(messages).where(col("url").isNotNull())
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_timestamp = current_timestamp()
    alerts_df = (
        match_rules(articles_df, rules)
        .withColumn("batch", batch_timestamp)
        .groupBy("rule_id", "url")
        .agg(F.min(struct(*MESSAGE_ORDER, "batch", "title", "source")).alias("first"))
        .where(col("first.batch") == batch_timestamp)
    )
    output_df = alerts_df.select(
        "rule_id",
        "url",
        "first.title",
        "first.source",
        col("first.sent_at").alias("matched_at"),
    )
    return start_live_table(output_df, location, ["rule_id", "url"], every)
