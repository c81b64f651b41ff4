"""Feed poll monitoring: failures, outages and headline list turnover."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    min_by,
    posexplode,
    struct,
    to_date,
    when,
)

from wiredesk.functions.times import interval_literal
from wiredesk.functions.values import total
from wiredesk.operators.ordered import (
    SLICE,
    with_running_aggregates,
    agg_preceding,
    assign_range_slices,
    agg_group,
)
from wiredesk.operators.polls import (
    get_successful_polls,
    validate_polls,
    distinct_article_urls,
)

# Feeds are polled every ten minutes, so a gap longer than this means a poll was missed.
MAX_POLL_GAP = timedelta(minutes=15)

_POLL_ORDER = ["polled_at", "poll_id"]


def summarize_daily_health(responses: DataFrame) -> DataFrame:
    """Count failures by type, successful polls and articles returned, per country and day."""
    status = col("http_status")
    is_success = col("failure").isNull()
    article_count = array_size("articles")
    is_2xx = status.between(200, 299)
    return (
        validate_polls(responses)
        .groupBy("country", to_date("polled_at").alias("poll_day"))
        .agg(
            count("*").alias("polls"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(~is_2xx).alias("http_errors"),
            count_if(is_2xx & ~is_success).alias("bad_bodies"),
            count_if(is_success).alias("good_polls"),
            count_if(article_count == 0).alias("empty_polls"),
            total(article_count).alias("articles_sent"),
        )
    )


def find_outages(responses: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Find each feed's outages and count the failed polls strictly within them.

    An outage is a gap longer than `max_gap` between consecutive successful polls. Failures before a
    feed's first success or after its last form an open-ended outage with a null boundary.
    """
    any_success = bool_or(col("failure").isNull())
    outcomes = (
        validate_polls(responses)
        .groupBy("feed_id", "polled_at")
        .agg(
            when(any_success, col("polled_at")).alias("good_at"),
            when(any_success, 0).otherwise(count("*")).alias("failed"),
        )
    )
    with_last_success = with_running_aggregates(
        outcomes,
        ["feed_id"],
        ["polled_at"],
        last_good_at=agg_preceding(F.max, "good_at"),
    )
    intervals = with_last_success.groupBy("feed_id", "last_good_at").agg(
        F.max("good_at").alias("next_good_at"), F.sum("failed").alias("failed_polls")
    )
    exceeds_max_gap = col("next_good_at") > col("last_good_at") + interval_literal(
        max_gap
    )
    return intervals.where(coalesce(exceeds_max_gap, col("failed_polls") > 0))


def count_new_urls(responses: DataFrame) -> DataFrame:
    """Count URLs per successful poll: distinct, carried over from the feed's prior poll, and new."""
    poll_urls = get_successful_polls(responses).select(
        "feed_id", *_POLL_ORDER, distinct_article_urls().alias("listed")
    )
    polls = assign_range_slices(poll_urls, ["feed_id"], _POLL_ORDER)

    previous = agg_preceding(F.max, struct(*_POLL_ORDER, "listed"))
    overlap_counts = with_running_aggregates(
        polls, ["feed_id"], _POLL_ORDER, previous=previous
    ).select(
        "poll_id",
        "feed_id",
        array_size("listed").alias("urls"),
        array_size(array_intersect("listed", "previous.listed")).alias("carried_over"),
    )
    listings = polls.select(
        explode("listed").alias("url"),
        "feed_id",
        struct(*_POLL_ORDER, "feed_id").alias("poll"),
    )
    # Find the first poll to list each URL, both per feed and across all feeds.
    first_seen = (
        listings.groupingSets([["url", "feed_id"], ["url"]], "url", "feed_id")
        .agg(
            F.min("poll").alias("first"),
            grouping("feed_id").cast("int").alias("new_overall"),
        )
        .select(
            "first.poll_id",
            "first.feed_id",
            "new_overall",
            (1 - col("new_overall")).alias("new_to_feed"),
        )
    )
    count_columns = ("urls", "carried_over", "new_to_feed", "new_overall")
    return (
        overlap_counts.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("poll_id", "feed_id")
        .agg(*(total(name).alias(name) for name in count_columns))
    )


def summarize_feed_yield(responses: DataFrame) -> DataFrame:
    """Count, per feed, the successful polls with no new URLs and those with only new URLs.

    Many `idle_polls` suggest the feed could be polled less often. `all_new_polls`, including the
    first poll, have no overlap with earlier polls, so articles may have been missed between polls.
    """
    new_count = col("new_to_feed")
    return (
        count_new_urls(responses)
        .groupBy("feed_id")
        .agg(
            count("*").alias("good_polls"),
            count_if(new_count == 0).alias("idle_polls"),
            count_if((new_count > 0) & (new_count == col("urls"))).alias(
                "all_new_polls"
            ),
            F.sum(new_count).alias("articles"),
            F.sum("new_overall").alias("found_first"),
        )
    )


def find_listing_streaks(responses: DataFrame) -> DataFrame:
    """Return each streak of a feed's consecutive successful polls listing a URL, with its best rank.

    Only a successful poll without the URL ends a streak; failed polls and polling gaps do not.
    """
    poll_urls = get_successful_polls(responses).select(
        "feed_id", *_POLL_ORDER, col("articles.url").alias("urls")
    )
    polls = with_running_aggregates(
        poll_urls,
        ["feed_id"],
        _POLL_ORDER,
        poll_no=agg_preceding(F.sum, lit(1)),
        feed_polls=agg_group(F.sum, lit(1)),
    )
    ranked = polls.select("*", posexplode("urls").alias("place", "url"))
    is_first_in_poll = array_position("urls", col("url")) == col("place") + 1
    listings = ranked.where(is_first_in_poll).select(
        "feed_id", "url", *_POLL_ORDER, "poll_no", "feed_polls", "place", SLICE
    )
    # Gaps and islands: the number of earlier polls without the URL is constant within a streak.
    numbered = with_running_aggregates(
        listings,
        ["feed_id", "url"],
        ["poll_no"],
        listing_no=agg_preceding(F.sum, lit(1)),
    )
    return (
        numbered.groupBy(
            "feed_id", "url", (col("poll_no") - col("listing_no")).alias("spell")
        )
        .agg(
            min_by("poll_id", "poll_no").alias("first_poll_id"),
            F.min("polled_at").alias("entered_at"),
            F.max("polled_at").alias("last_listed_at"),
            count("*").alias("polls"),
            (F.min("place") + 1).alias("best_rank"),
            bool_or(col("poll_no") == col("feed_polls") - 1).alias("still_listed"),
        )
        .drop("spell")
    )
