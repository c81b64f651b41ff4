"""Deduplication and enrichment of the news table, where each poll adds a row per listed article."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wiredesk.functions.times import descending_time_key
from wiredesk.operators.skew import join_dimension
from wiredesk.schemas import ARTICLE_COLUMNS


def nulls_last(name: str) -> list[Column]:
    """Return struct fields that sort a column in ascending order with nulls last."""
    return [col(name).isNull().alias(f"no_{name}"), col(name)]


def latest_version() -> Column:
    """Return an aggregate selecting an article's latest title, source and publishedat as a struct.

    Orders by publication time descending, then by title and source ascending. Nulls sort last in
    each field, so the result is deterministic regardless of row order.
    """
    published_at = col("publishedat")
    return F.min(
        struct(
            published_at.isNull().alias("no_time"),
            descending_time_key(published_at).alias("age"),
            *nulls_last("title"),
            *nulls_last("source"),
            published_at,
        )
    ).alias("current")


def current_articles(articles: DataFrame) -> DataFrame:
    """Return the latest row for each non-null URL."""
    latest = articles.where(col("url").isNotNull()).groupBy("url").agg(latest_version())
    return latest.select(
        "url", "current.title", "current.source", "current.publishedat"
    )


def count_duplicates(articles: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `copies`."""
    return articles.groupBy(*ARTICLE_COLUMNS).agg(count("*").alias("copies"))


def with_source_details(
    df: DataFrame, directory: DataFrame, *columns: str
) -> DataFrame:
    """Left join source directory columns on exact `source`; unmatched sources get nulls."""
    return join_dimension(
        df, directory.select("source", *columns), "source", "left", df.columns
    )
