"""Word frequency and trend analysis for headlines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    length,
    row_number,
    to_date,
)

from wiredesk.analytics.volume import rolling_article_count
from wiredesk.functions.text import distinct_words, words
from wiredesk.functions.values import digest
from wiredesk.operators.reuse import checkpoint_reliably


def find_trending_words(
    articles: DataFrame, top_n: int = 10, min_articles: int = 3
) -> DataFrame:
    """Return each day's top trending words, ranked by article count relative to the prior week.

    The score is 7 * (articles + 1) / (prior_articles + 7), the smoothed ratio to the daily mean.
    """
    headlines = (
        articles.select(to_date("publishedat").alias("published_day"), "url", "title")
        .dropna()
        .distinct()
        .withColumn("url", digest("url"))
    )
    daily_counts = (
        headlines.select(
            "published_day", "url", explode(distinct_words("title")).alias("word")
        )
        .groupBy("word", "published_day")
        .agg(count_distinct("url").alias("articles"))
    )
    scored = (
        daily_counts.withColumn("prior_articles", rolling_article_count("word", -7, -1))
        .where(col("articles") >= min_articles)
        .withColumn(
            "trend_score", 7 * (col("articles") + 1) / (col("prior_articles") + 7)
        )
    )
    # Spark applies the per-day rank limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("published_day").orderBy(
        desc("trend_score"), desc("articles"), "word"
    )
    return (
        scored.withColumn("word_rank", row_number().over(rank_window))
        .where(col("word_rank") <= top_n)
        .select(
            "published_day",
            "word_rank",
            "word",
            "articles",
            "prior_articles",
            "trend_score",
        )
    )


def find_frequent_words(
    articles: DataFrame, one_in_n: int = 1000, min_length: int = 4
) -> DataFrame:
    """Return words with a relative frequency of at least 1 / `one_in_n`, counting duplicate rows.

    Partial aggregation keeps the shuffle small enough to count exactly, without a sketch.
    """
    occurrences = articles.select(explode(words("title")).alias("word"))
    counts = occurrences.where(length("word") >= min_length).groupBy("word").count()
    counts = checkpoint_reliably(counts)
    total_occurrences = counts.agg(F.sum("count")).scalar()
    frequent_words = counts.where(col("count") * one_in_n >= total_occurrences)
    return frequent_words.select("word", col("count").alias("occurrences_estimate"))
