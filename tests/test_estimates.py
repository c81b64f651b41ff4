"""Test queries with no plain SQL equivalent against brute-force or exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_dt_interval

from tests import by_hand
from tests.building import START_TIME, make_df, make_feed_response
from tests.comparing import to_multiset, run_sql
from wiredesk.analytics import queries, sketches
from wiredesk.functions.times import timestamp_ntz_literal
from wiredesk.monitoring.queries import approx_lag_quantiles
from wiredesk.plain_sql import load_statement
from wiredesk.sources.dataset import read_table


@pytest.fixture(params=["sample", "edge cases"])
def data_dir(request, datasets, awkward_dir):
    return str(datasets / "sf0.01") if request.param == "sample" else awkward_dir


def test_story_clusters(spark, data_dir):
    articles = read_table(spark, data_dir, "news_articles").collect()
    assert to_multiset(queries.story_clusters(spark, data_dir)) == to_multiset(
        by_hand.brute_force_story_clusters(articles)
    )


def test_source_influence(spark, data_dir):
    sources, weights = by_hand.build_follow_graph(
        read_table(spark, data_dir, "news_articles").collect()
    )
    actual = queries.source_influence_rank(spark, data_dir).collect()
    expected = by_hand.page_rank(sources, weights)
    assert {row.source: row.influence for row in actual} == pytest.approx(
        expected, rel=1e-9
    )
    assert all(
        row.followers == sum(leader == row.source for _, leader in weights)
        for row in actual
    )


def test_distinct_articles_per_period(spark, data_dir):
    urls_by_period = defaultdict(list)
    for _, source, published_at, url in read_table(
        spark, data_dir, "news_articles"
    ).collect():
        if None not in (source, published_at, url):
            day = published_at.date()
            period_starts = {
                "day": day,
                "week": day - timedelta(day.weekday()),
                "month": day.replace(day=1),
            }
            for grain, start in period_starts.items():
                urls_by_period[source, grain, start].append(url)

    actual = queries.approx_distinct_articles(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (*period, len(urls)) for period, urls in urls_by_period.items()
    )
    for row in actual:
        assert row.articles_estimate == pytest.approx(
            len(set(urls_by_period[row[:3]])), rel=0.05, abs=2
        )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    day_offset = make_dt_interval((col("id") % 2).cast("int"))
    articles = spark.range(400_000).select(
        lit("Wire").alias("source"),
        (timestamp_ntz_literal(START_TIME) + day_offset).alias("publishedat"),
        (col("id") % 300_001).cast("string").alias("url"),
    )
    daily_sketches = sketches.build_daily_sketches(articles)
    assert daily_sketches.agg(F.max(length("urls"))).first()[0] < 17_000
    weekly_row = (
        sketches.estimate_distinct_urls_by_period(daily_sketches)
        .where("grain = 'week'")
        .first()
    )
    assert weekly_row.articles_estimate == pytest.approx(300_001, rel=0.03)


def test_lag_quantiles(spark, data_dir):
    lags_by_day = defaultdict(list)
    for _, _, sent_at, _, _, lag in run_sql(load_statement("message_lags"), data_dir)[
        1
    ]:
        if lag is not None:
            lags_by_day[sent_at.date()].append(lag)

    actual = approx_lag_quantiles(spark, data_dir).collect()
    assert {row.sent_day: row.messages for row in actual} == {
        day: len(lags) for day, lags in lags_by_day.items()
    }
    for day, count, *estimates in actual:
        sorted_lags = sorted(lags_by_day[day])
        rank_tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sorted_lags
            assert (
                bisect_left(sorted_lags, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(sorted_lags, estimate) + rank_tolerance
            )


def test_country_overlap(spark, data_dir):
    country_urls = defaultdict(set)
    for _, _, _, country, *_, url in run_sql(
        load_statement("polled_articles"), data_dir
    )[1]:
        if url is not None:
            country_urls[country].add(url)
    assert to_multiset(queries.approx_country_overlap(spark, data_dir)) == to_multiset(
        (
            a,
            b,
            len(country_urls[a] | country_urls[b]),
            len(country_urls[a] & country_urls[b]),
        )
        for a, b in combinations(sorted(country_urls), 2)
    )


def test_country_overlap_when_cardinality_exceeds_sketch_size(spark):
    country_urls = {
        "gb": range(60_000),
        "nz": range(-3, 0),
        "us": range(40_000, 100_000),
    }
    polls = [
        make_feed_response(
            poll_id, [{"url": str(url)} for url in urls], country=country
        )
        for poll_id, (country, urls) in enumerate(country_urls.items())
    ]
    for row in sketches.estimate_country_overlap(
        make_df(spark, "feed_responses", polls)
    ).collect():
        a = set(country_urls[row.country_a])
        b = set(country_urls[row.country_b])
        assert row[2:] == pytest.approx((len(a | b), len(a & b)), abs=0.03 * len(a | b))
