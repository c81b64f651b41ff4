"""Publishing volume and cadence metrics. Articles are counted by distinct URL to ignore duplicates.

Window functions run over daily aggregates, so even high-volume sources have only one row per day.
"""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    hour,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
    weekday,
    when,
)

from wiredesk.functions.times import (
    timestamp_ntz_literal,
    seconds_between,
    interval_literal,
    week_start,
)
from wiredesk.functions.values import total
from wiredesk.operators.articles import with_source_details
from wiredesk.operators.ordered import (
    with_running_aggregates,
    agg_preceding,
    agg_group,
    with_exact_quantiles,
)

INACTIVITY_THRESHOLD = timedelta(hours=168)


def select_dated_articles(articles_df: DataFrame) -> DataFrame:
    """Select `source`, `published_day` and `url`, dropping rows where any is null."""
    return articles_df.dropna(subset=["source", "publishedat", "url"]).select(
        "source", to_date("publishedat").alias("published_day"), "url"
    )


def count_daily_articles(articles_df: DataFrame) -> DataFrame:
    """Count distinct articles per source and day. Days without articles are omitted."""
    by_source_day = select_dated_articles(articles_df).groupBy(
        "source", "published_day"
    )
    return by_source_day.agg(count_distinct("url").alias("articles"))


def rolling_article_count(
    partition_col: str, start_offset: int, end_offset: int
) -> Column:
    """Sum `articles` per key over an inclusive range of calendar-day offsets from each row."""
    window = (
        Window.partitionBy(partition_col)
        .orderBy(unix_date("published_day"))
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(F.sum("articles").over(window), lit(0))


def compute_daily_volume(articles_df: DataFrame) -> DataFrame:
    """Compute each source's daily article count, day-over-day change and 7-day moving average."""
    return count_daily_articles(articles_df).withColumns(
        {
            "day_change": col("articles") - rolling_article_count("source", -1, -1),
            "average_7d": rolling_article_count("source", -6, 0) / 7,
        }
    )


def detect_spikes(
    articles_df: DataFrame, min_ratio: int = 3, min_articles: int = 5
) -> DataFrame:
    """Return days when a source published at least `min_ratio` times its prior 7-day average."""
    daily_count = col("articles")
    prior_count = col("prior_articles")
    return (
        count_daily_articles(articles_df)
        .withColumn("prior_articles", rolling_article_count("source", -7, -1))
        .where(
            (daily_count >= min_articles)
            & (prior_count > 0)
            & (7 * daily_count >= min_ratio * prior_count)
        )
        .withColumn("spike_ratio", 7 * daily_count / prior_count)
    )


def rank_weekly_sources(articles_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` sources by article count, with their share and prior-week rank."""
    weekly_df = (
        select_dated_articles(articles_df)
        .groupBy(week_start(col("published_day")).alias("week_start"), "source")
        .agg(count_distinct("url").alias("articles"))
        .withColumn("fewest", -col("articles"))
    )
    ranked_df = with_running_aggregates(
        weekly_df,
        ["week_start"],
        ["fewest", "source"],
        ahead=agg_preceding(F.sum, lit(1)),
        week_articles=agg_group(F.sum, "articles"),
    )
    rank = (col("ahead") + 1).cast("int")
    previous_week_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return ranked_df.select(
        "week_start",
        rank.alias("source_rank"),
        "source",
        "articles",
        (col("articles") / col("week_articles")).alias("article_share"),
        F.max(rank).over(previous_week_window).alias("previous_rank"),
    ).where(col("source_rank") <= top_n)


def build_heatmap(articles_df: DataFrame, source_directory_df: DataFrame) -> DataFrame:
    """Count articles by source category, weekday (1 = Monday) and hour, with the category share."""
    valid_df = articles_df.select("source", "publishedat", "url").dropna(
        subset=["publishedat", "url"]
    )
    counts_df = (
        with_source_details(valid_df, source_directory_df, "category")
        .groupBy(
            "category",
            (weekday("publishedat") + 1).alias("day_of_week"),
            hour("publishedat").alias("hour_of_day"),
        )
        .agg(count_distinct("url").alias("articles"))
    )
    category_total = F.sum("articles").over(Window.partitionBy("category"))
    return counts_df.withColumn("category_share", col("articles") / category_total)


def build_coverage_rollup(
    articles_df: DataFrame, source_directory_df: DataFrame
) -> DataFrame:
    """Count rows, articles and sources at depth 0 (total), 1 (category), 2 (country), 3 (source)."""
    # Emit one row per (source, url) and one subtotal row per source. Counting sources from the
    # subtotals avoids a second distinct aggregate over all URLs in the rollup.
    is_source_subtotal = grouping("url") == 1
    counts_df = articles_df.groupingSets(
        [["source", "url"], ["source"]], "source", "url"
    ).agg(when(is_source_subtotal, count("*")).alias("source_rows"))
    flagged_df = counts_df.withColumn(
        "is_source", col("source_rows").isNotNull() & col("source").isNotNull()
    )
    rollup_cols = ["category", "country", "source"]
    rollup_df = (
        with_source_details(flagged_df, source_directory_df, "category", "country")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            total("source_rows").alias("table_rows"),
            count_distinct("url").alias("articles"),
            count_if("is_source").alias("sources"),
        )
        .select("depth", *rollup_cols, "table_rows", "articles", "sources")
    )
    if articles_df.isEmpty():
        # Spark's rollup omits the grand total row when the input is empty.
        return articles_df.sparkSession.createDataFrame(
            [(0, None, None, None, 0, 0, 0)], rollup_df.schema
        )
    return rollup_df


def compute_cadence(
    articles_df: DataFrame,
    as_of: datetime,
    inactivity_threshold: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Compute each source's median and longest gap between articles, and flag inactive sources."""
    published_df = articles_df.where(
        col("publishedat") < timestamp_ntz_literal(as_of)
    ).dropna(subset=["source", "url"])
    timestamp_counts_df = (
        published_df.groupBy("source", "url")
        .agg(F.min("publishedat").alias("at"))
        .groupBy("source", "at")
        .count()
    )
    lagged_df = with_running_aggregates(
        timestamp_counts_df, ["source"], ["at"], previous=agg_preceding(F.max, "at")
    )

    # The first article at a timestamp gets the gap since the previous one; the rest get a zero gap.
    weighted_gaps = array(
        struct(
            seconds_between(col("previous"), col("at")).alias("gap"),
            col("previous").isNotNull().cast("long").alias("gaps"),
        ),
        struct(lit(0).cast("long").alias("gap"), (col("count") - 1).alias("gaps")),
    )
    histogram_df = (
        lagged_df.select("source", "at", inline(weighted_gaps))
        .groupBy("source", "gap")
        .agg(F.sum("gaps").alias("gaps"), F.max("at").alias("at"))
    )
    return (
        with_exact_quantiles(
            histogram_df, "source", "gap", "gaps", {"median": Fraction(1, 2)}
        )
        .groupBy("source")
        .agg(
            (F.sum("gaps") + 1).alias("articles"),
            F.max("at").alias("last_published"),
            F.max("median").alias("median_gap_s"),
            F.max(when(col("gaps") > 0, col("gap"))).alias("longest_gap_s"),
            (
                F.max("at")
                < timestamp_ntz_literal(as_of) - interval_literal(inactivity_threshold)
            ).alias("is_silent"),
        )
    )
