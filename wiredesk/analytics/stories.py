"""Clustering of near-duplicate headlines into stories."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sort_array,
    split,
    struct,
)

from wiredesk.functions.text import distinct_words
from wiredesk.functions.times import time_bucket
from wiredesk.functions.values import digest
from wiredesk.operators.components import with_component_aggregates
from wiredesk.operators.reuse import checkpoint_reliably, with_column_evaluated_once
from wiredesk.operators.similar_sets import SetSimilarityJoiner

# Link titles whose word sets are at least 80% similar and that appear within 48 hours.
STORY_LINKER = SetSimilarityJoiner(threshold=Fraction(4, 5), reach=timedelta(hours=48))


def cluster_titles(
    articles_df: DataFrame, joiner: SetSimilarityJoiner = STORY_LINKER
) -> DataFrame:
    """Label each distinct title with the earliest title and size of its connected component."""
    valid_df = articles_df.dropna(subset=["title", "publishedat"])
    titles_df = valid_df.groupBy("title").agg(
        F.min("publishedat").alias("first_published")
    )
    normalized_title = array_join(sort_array(distinct_words("title")), " ")
    normalized_df = with_column_evaluated_once(titles_df, "words", normalized_title)

    # Titles with the same word set and time bucket always match, so collapse them into one node.
    bucketed_df = normalized_df.where(col("words") != "").withColumn(
        "slot", time_bucket(col("first_published"), joiner.reach)
    )
    titles_df = checkpoint_reliably(
        bucketed_df.withColumn("node", digest(concat_ws(" ", "slot", "words")))
    )
    nodes_df = titles_df.groupBy("node", "words", "slot").agg(
        F.min("first_published").alias("first"), F.max("first_published").alias("last")
    )

    stories_df = with_component_aggregates(
        titles_df.select("title", "first_published", "node"),
        joiner.links(
            checkpoint_reliably(nodes_df).withColumn("words", split("words", " "))
        ),
        earliest=(F.min, struct("first_published", "title")),
        story_size=(F.sum, lit(1)),
    )
    return stories_df.select(
        "title",
        "first_published",
        col("earliest.title").alias("story_title"),
        "story_size",
    )
