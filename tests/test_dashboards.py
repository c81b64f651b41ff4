"""Edge-case tests for dashboard and URL curation queries, with hand-computed expected results."""

import math
from datetime import timedelta

from tests.building import START_TIME
from tests.comparing import to_multiset
from wiredesk.analytics import queries
from wiredesk.curation import queries as curation

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
MONDAY = START_TIME.date()


def make_daily_article_rows(source, day_offset, count, title=None):
    """Build two identical rows for each of `count` articles, dated `day_offset` days from START_TIME."""
    return [
        (title, source, START_TIME + day_offset * DAY, f"u{n}") for n in range(count)
    ] * 2


def make_url_rows(*source_url_pairs):
    return [(None, source, None, url) for source, url in source_url_pairs]


def test_days_without_rows_count_as_zero(answer):
    articles = (
        make_daily_article_rows("Wire", 0, 7)
        + make_daily_article_rows("Wire", 6, 14)
        + make_daily_article_rows("Wire", 7, 7)
    )
    assert answer(
        queries.source_daily_volume,
        news_articles=articles + make_daily_article_rows(None, 0, 1),
    ) == to_multiset(
        [
            ("Wire", MONDAY, 7, 7, 1.0),
            ("Wire", MONDAY + 6 * DAY, 14, 14, 3.0),
            ("Wire", MONDAY + 7 * DAY, 7, -7, 3.0),
        ]
    )


def test_spike_alert_fires_at_exactly_three_times_baseline(answer):
    cases = {
        "exact": (-7, 14, 6),
        "short": (-7, 15, 6),
        "few": (-1, 1, 4),
        "new": (-8, 1, 9),
    }
    articles = [
        row
        for source, (day_offset, prior_count, current_count) in cases.items()
        for row in make_daily_article_rows(source, day_offset, prior_count)
        + make_daily_article_rows(source, 0, current_count)
    ]
    alerts = answer(queries.volume_spike_alerts, news_articles=articles)
    assert alerts == to_multiset([("exact", MONDAY, 6, 14, 3.0)])


def test_rollup_distinguishes_null_keys_from_subtotals(answer):
    articles = make_url_rows(("Wire", "u"), ("Wire", "u"), ("wire", "u"), (None, None))
    directory = [("Wire", None, "sports", None)]
    assert answer(
        queries.coverage_rollup, news_articles=articles, source_directory=directory
    ) == to_multiset(
        [
            (0, None, None, None, 4, 1, 2),
            *(
                (depth, category, None, None, 2, 1, 1)
                for depth in (1, 2)
                for category in ("sports", None)
            ),
            (3, "sports", None, "Wire", 2, 1, 1),
            (3, None, None, "wire", 1, 1, 1),
            (3, None, None, None, 1, 0, 0),
        ]
    )


def test_top_sources_break_ties_by_code_point_and_keep_previous_rank_outside_top_ten(
    answer,
):
    sunday_rows = [
        row
        for source in "ABCDEFGHIJa"
        for row in make_daily_article_rows(source, -1, 1)
    ]
    articles = (
        sunday_rows
        + make_daily_article_rows("a", 0, 3)
        + make_daily_article_rows("new", 6, 1)
    )
    previous_top_ten = [
        (MONDAY - 7 * DAY, *entry, 1, 0.090909, None)
        for entry in enumerate("ABCDEFGHIJ", 1)
    ]
    assert answer(queries.top_sources_weekly, news_articles=articles) == to_multiset(
        [
            *previous_top_ten,
            (MONDAY, 1, "a", 3, 0.75, 11),
            (MONDAY, 2, "new", 1, 0.25, None),
        ]
    )


def test_heatmap_week_runs_from_monday_to_sunday(answer):
    articles = make_daily_article_rows("Wire", 0, 3) + [
        (None, None, START_TIME - TICK, "u0")
    ]
    assert answer(
        queries.publishing_heatmap, news_articles=articles, source_directory=[]
    ) == to_multiset([(None, 1, 0, 3, 0.75), (None, 7, 23, 1, 0.25)])


def test_source_is_inactive_after_more_than_168_hours(answer):
    offset_seconds = [-100, -10.5, -10.5, -3, 0]
    articles = [
        (None, "Just", START_TIME + timedelta(seconds=offset), f"u{n}")
        for n, offset in enumerate(offset_seconds)
    ]
    articles += [
        (None, "Gone", START_TIME - TICK, "u"),
        (None, "Gone", START_TIME + DAY, "u"),
    ]
    articles += [(None, "Gone", START_TIME + 7 * DAY, "later")]
    assert answer(queries.source_cadence, news_articles=articles) == to_multiset(
        [
            ("Just", 5, START_TIME, 3, 89, False),
            ("Gone", 1, START_TIME - TICK, None, None, True),
        ]
    )


def test_trending_words_use_previous_seven_days_as_baseline(answer):
    articles = make_daily_article_rows(
        None, 0, 3, "Storm, storm ENDS; rain"
    ) + make_daily_article_rows(None, 0, 2, "rare")
    articles += make_daily_article_rows(None, -7, 1, "rain") + make_daily_article_rows(
        None, -8, 2, "ends"
    )
    expected = [(1, "ends", 3, 0, 4), (2, "storm", 3, 0, 4), (3, "rain", 3, 1, 3.5)]
    assert answer(queries.trending_words, news_articles=articles) == to_multiset(
        (MONDAY, *row) for row in expected
    )


def test_lead_follow_window_includes_48_hour_boundary(answer):
    publish_times = {
        "b": START_TIME,
        "B": START_TIME,
        "just": START_TIME + 2 * DAY,
        "late": START_TIME + 2 * DAY + TICK,
    }
    articles = [
        ("Storm  ENDS!", source, published_at, "u")
        for source, published_at in publish_times.items()
    ]
    articles += [
        ("storm ends", "b", START_TIME + 9 * DAY, None),
        ("Ends storm", "other", START_TIME, "v"),
    ]
    assert answer(queries.source_lead_follow, news_articles=articles) == to_multiset(
        [("B", "b", 1, 0), ("B", "just", 1, 172_800)]
    )
    assert answer(queries.syndicated_headlines, news_articles=articles) == to_multiset(
        [("storm ends", 4, 1, "B", START_TIME, 172_800)]
    )


def test_search_scores_by_bm25_and_breaks_ties_by_title(answer):
    source_by_title = {
        "storm storm": "Wire",
        "storm b": "Wire",
        "storm a": "Post",
        "calm day": "Post",
    }
    articles = [
        (title, source, None, None)
        for title, source in [*source_by_title.items(), ("?", "Post")]
    ]
    rules = [(1, "Storm STORM", None), (2, "storm", "Post"), (3, "?!", None)]
    tf1_score, tf2_score = (
        round(math.log(1 + 1.5 / 3.5) * tf_weight, 6) for tf_weight in (1, 4.4 / 3.2)
    )
    assert answer(
        queries.headline_search, news_articles=articles, alert_rules=rules
    ) == to_multiset(
        [
            (1, 1, "storm storm", tf2_score),
            (1, 2, "storm a", tf1_score),
            (1, 3, "storm b", tf1_score),
            (2, 1, "storm a", tf1_score),
        ]
    )


def test_variants_share_a_canonical_url(answer):
    plain_url, tracking_url = (
        "http://a.example/x",
        "HTTPS://WWW.A.example/x/?utm_a=1#top",
    )
    articles = make_url_rows(
        *(
            (None, url)
            for url in (plain_url, plain_url, tracking_url, "http://a.example/X", "/x")
        )
    )
    assert answer(curation.url_variants, news_articles=articles) == to_multiset(
        [(plain_url, "a.example/x", 2, 2), (tracking_url, "a.example/x", 2, 1)]
    )


def test_source_imputation_requires_strict_majority(answer):
    tied_pairs = [("A", "http://half.example/1")] * 3 + [("B", "http://half.example/2")]
    majority_pairs = [
        (source, f"http://WWW.most.example/{n}") for n, source in enumerate("AAB")
    ]
    null_source_pairs = [
        (None, url) for url in ("http://half.example/1", "https://most.example?x", "/x")
    ]
    results = answer(
        curation.source_fill_from_host,
        news_articles=make_url_rows(*tied_pairs, *majority_pairs, *null_source_pairs),
    )
    assert results == to_multiset(
        [
            ("http://half.example/1", "half.example", 2, None),
            ("https://most.example?x", "most.example", 3, "A"),
            ("/x", None, 0, None),
        ]
    )


def test_identity_groups_link_url_variants_and_same_day_title_matches(answer):
    articles = [
        (None, None, None, "a#top"),
        ("Title", "Wire", START_TIME, "a?x"),
        ("Title", "Wire", START_TIME + DAY - TICK, "b"),
        ("Title", "Wire", START_TIME + DAY, "c"),
    ]
    assert answer(
        curation.article_identity_groups, news_articles=articles
    ) == to_multiset(
        [("a#top", "a#top", 3), ("a?x", "a#top", 3), ("b", "a#top", 3), ("c", "c", 1)]
    )
