"""Approximate distinct counts using HyperLogLog and theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from wiredesk.analytics.volume import select_dated_articles
from wiredesk.functions.times import week_start
from wiredesk.operators.ordered import with_running_aggregates, agg_preceding
from wiredesk.operators.polls import get_successful_polls, distinct_article_urls

# Log2 of the number of entries per sketch. This value gives a standard error below 1%.
SKETCH_BITS = 14


def build_daily_sketches(articles_df: DataFrame) -> DataFrame:
    """Return exact `table_rows` and a HyperLogLog URL sketch (up to 16 KB) per source and day."""
    return (
        select_dated_articles(articles_df).groupBy("source", "published_day")
        # Hash the URLs first because sketches ignore empty strings.
        .agg(
            count("*").alias("table_rows"),
            hll_sketch_agg(xxhash64("url"), SKETCH_BITS).alias("urls"),
        )
    )


def estimate_distinct_urls_by_period(daily_sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each source's distinct URLs by day, week and month."""
    day = col("published_day")
    period_starts = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches_df.select(
            "source", "table_rows", "urls", inline(array(*periods))
        )
        .groupBy("source", "grain", "period_start")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("articles_estimate"),
        )
    )


def estimate_country_overlap(responses_df: DataFrame) -> DataFrame:
    """Estimate the size of the URL union and intersection for each pair of countries.

    Polls are aggregated into one theta sketch per country, so only the sketches are self-joined.
    """
    country_urls_df = get_successful_polls(responses_df).select(
        "country", explode(distinct_article_urls()).alias("url")
    )
    sketches_df = country_urls_df.groupBy("country").agg(
        theta_sketch_agg(xxhash64("url"), SKETCH_BITS).alias("urls")
    )
    indexed_df = with_running_aggregates(
        sketches_df, [], ["country"], place=agg_preceding(F.sum, lit(1))
    )

    left_df = indexed_df.select(
        "place", col("country").alias("country_a"), col("urls").alias("urls_a")
    )
    right_df = indexed_df.where(col("place") > 0).select(
        explode(sequence(lit(0), col("place") - 1)).alias("place"),
        col("country").alias("country_b"),
        col("urls").alias("urls_b"),
    )
    union_size = theta_sketch_estimate(theta_union("urls_a", "urls_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("urls_a", "urls_b"))
    return left_df.join(right_df, "place").select(
        "country_a",
        "country_b",
        union_size.alias("either_estimate"),
        least(intersection_size, union_size).alias("both_estimate"),
    )
