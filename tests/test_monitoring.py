"""Edge-case tests for the monitoring jobs, with manually computed expected results."""

import json
from datetime import timedelta

from tests.building import (
    START_TIME,
    article,
    message,
    minutes_after_start,
    make_feed_response,
)
from tests.comparing import to_multiset
from wiredesk.monitoring import queries

MICROSECOND = timedelta(microseconds=1)


def listing(poll_id, urls, at, feed_id=1):
    return make_feed_response(
        poll_id, [article(url) for url in urls], at=at, feed_id=feed_id
    )


def make_json_lines(*records):
    return [(line_no, json.dumps(record)) for line_no, record in enumerate(records)]


def test_poll_failure_categories_are_mutually_exclusive(answer):
    polls = [
        make_feed_response(1, None, None),
        make_feed_response(2, [], 300),
        make_feed_response(3, "<html>", 299),
        make_feed_response(4, []),
    ]
    polls += [listing(5, "aa", at=1439.9), listing(6, "a", at=1440)]
    assert answer(queries.poll_health_daily, feed_responses=polls) == to_multiset(
        [
            ("us", START_TIME.date(), 5, 1, 1, 1, 2, 1, 2),
            ("us", minutes_after_start(1440).date(), 1, 0, 0, 0, 1, 0, 1),
        ]
    )


def test_gap_of_exactly_fifteen_minutes_is_not_an_outage(answer):
    successful = [
        make_feed_response(n, [], at=at) for n, at in enumerate([0, 15, 30.01])
    ]
    failed = [
        make_feed_response(10 + n, None, 500, at)
        for n, at in enumerate([-5, 7, 15, 20, 30.01])
    ]
    polls = [*successful, *failed, make_feed_response(20, None, None, feed_id=2)]
    assert answer(queries.poll_outages, feed_responses=polls) == to_multiset(
        [
            (1, None, START_TIME, 1),
            (1, minutes_after_start(15), minutes_after_start(30.01), 1),
            (2, None, None, 1),
        ]
    )


def test_novelty_compares_with_last_successful_poll_feed_history_and_all_feeds(answer):
    polls = [
        listing(1, "aab", 0),
        make_feed_response(2, None, 500, at=5),
        listing(3, ["b", "c", None], 10),
    ]
    polls += [listing(4, "cd", 10, feed_id=2), listing(5, "ad", 20)]
    assert answer(queries.poll_novelty, feed_responses=polls) == to_multiset(
        [(1, 1, 2, 0, 2, 2), (3, 1, 2, 1, 1, 1), (4, 2, 2, 0, 2, 1), (5, 1, 2, 0, 1, 0)]
    )


def test_listing_interval_ends_on_empty_poll_but_not_on_failed_poll(answer):
    polls = [
        listing(1, [None, "a"], 0),
        make_feed_response(2, None, 500, at=10),
        listing(3, "aa", 20),
    ]
    polls += [listing(4, "", 30), listing(5, [None, "a"], 30)]
    assert answer(queries.headline_list_spells, feed_responses=polls) == to_multiset(
        [
            (1, "a", 1, START_TIME, minutes_after_start(20), 2, 1, False),
            (1, "a", 5, *[minutes_after_start(30)] * 2, 1, 2, True),
        ]
    )


def test_dead_letter_reports_first_matching_reason(answer):
    payloads = [
        None,
        "{",
        "[]",
        '{"url":" NULL ","publishedAt":"x"}',
        '{"url":1,"publishedAt":2025}',
    ]
    messages = [
        message(n, payload) for n, payload in enumerate([*payloads, '{"url":"u"}'])
    ]
    errors = [
        (0, "empty"),
        (1, "not_json"),
        (2, "not_object"),
        (34, "no_url"),
        (28, "bad_time"),
    ]
    assert answer(queries.message_dead_letters, topic_messages=messages) == to_multiset(
        (0, offset, START_TIME, *error) for offset, error in enumerate(errors)
    )


def test_schema_drift_distinguishes_key_case_and_value_types(answer):
    payloads = [
        {"url": "1", "URL": "u"},
        {"url": 1.5},
        {"url": "u", "title": None},
        "[]",
    ]
    messages = [message(n, payload, at=9 - n) for n, payload in enumerate(payloads)]
    assert answer(queries.message_schema_drift, topic_messages=messages) == to_multiset(
        [
            (START_TIME.date(), "url", "string", 2, minutes_after_start(7), True),
            (START_TIME.date(), "URL", "string", 1, minutes_after_start(9), False),
            (START_TIME.date(), "url", "number", 1, minutes_after_start(8), False),
            (START_TIME.date(), "title", "null", 1, minutes_after_start(7), True),
        ]
    )


def test_offset_gaps_are_detected_per_partition(answer):
    offsets = [16_382, 16_383, 16_384, 16_386, 2**33]
    messages = [message(offset, None, at=-n) for n, offset in enumerate(offsets)]
    messages.append(message(16_385, None, partition=1))
    assert answer(queries.topic_offset_gaps, topic_messages=messages) == to_multiset(
        [
            (0, 16_385, 16_385, 1, minutes_after_start(-2), minutes_after_start(-3)),
            (
                0,
                16_387,
                2**33 - 1,
                2**33 - 16_387,
                minutes_after_start(-3),
                minutes_after_start(-4),
            ),
        ]
    )


def test_ingest_lag_uses_only_first_message_per_url(answer):
    times = ["2025-04-21T00:01Z", "2025-04-21T01:59+02:00", "2025-04-20 23:58"]
    times += ["2025-04-20", "soon"]
    messages = [
        message(n, {"url": f"u{n}", "publishedAt": time})
        for n, time in enumerate(times)
    ]
    messages.append(message(9, {"url": "u4", "publishedAt": "2020-01-01"}))
    assert answer(queries.ingest_lag_by_source, topic_messages=messages) == to_multiset(
        [(None, 4, 1, 60, 86_400, 86_400)]
    )


def test_reconciliation_reports_furthest_pipeline_step_per_url(answer):
    actual = answer(
        queries.delivery_reconciliation,
        feed_responses=[
            listing(1, "aab", 0),
            make_feed_response(2, [article("c")], 503),
        ],
        topic_messages=[
            message(1, {"url": "b"}),
            message(2, {"url": 7}),
            message(3, {"URL": "a"}),
        ],
        staged_files=[
            ("x.csv", START_TIME, ",,,c\n,,soon,b\n,,,d"),
            ("x.CSV", START_TIME, ",,,a"),
        ],
        news_articles=[(None, None, None, url) for url in ("d", "d", None)],
    )
    assert actual == to_multiset(
        [
            ("a", 2, 0, 0, 0, "feed"),
            ("b", 1, 1, 0, 0, "topic"),
            ("c", 0, 0, 1, 0, "stage"),
            ("d", 0, 0, 1, 2, "table"),
        ]
    )


def test_load_backlog_deduplicates_ledger_rows(answer):
    news_table = "news_tables"
    report_table = "news_report_table"
    ledger = [("a.csv", news_table, START_TIME)] * 2 + [
        ("a.csv", report_table, START_TIME),
        ("a.csv", report_table, minutes_after_start(1)),
    ]
    files = [
        ("a.csv", START_TIME, "é"),
        ("b.csv", START_TIME, ""),
        ("notes", START_TIME, ""),
    ]
    actual = answer(
        queries.load_backlog,
        staged_files=files,
        load_ledger=[*ledger, ("c.csv", news_table, START_TIME)],
    )
    assert actual == to_multiset(
        [
            (news_table, "a.csv", "loaded", 1, START_TIME, 2),
            (report_table, "a.csv", "reloaded", 2, minutes_after_start(1), 2),
            *(
                (table, "b.csv", "pending", 0, None, 0)
                for table in (news_table, report_table)
            ),
            (news_table, "c.csv", "gone", 1, START_TIME, None),
        ]
    )


def test_run_totals_require_three_fields_and_parse_leniently(answer):
    fields = [["a", " 7 ", "2"], ["b", "3.0", "-2"], [None, None, None], ["c", "5"]]
    results = [(1, minutes_after_start(-n), row) for n, row in enumerate(fields)] + [
        (2, START_TIME, None)
    ]
    assert answer(queries.load_run_totals, load_results=results) == to_multiset(
        [(1, minutes_after_start(-3), 3, 7, 0, False), (2, START_TIME, 0, 0, 0, False)]
    )


def test_quality_profile_counts_duplicates_and_keeps_null_source(answer):
    news = (
        [("  ", "Wire", START_TIME, "u")] * 2
        + [("\t", "Wire", None, None)]
        + [(None,) * 4] * 2
    )
    directory = [("Wire", None, None, None)]
    actual = answer(
        queries.news_quality_profile, news_articles=news, source_directory=directory
    )
    assert actual == to_multiset(
        [
            ("Wire", 3, 2, 1, 2, 1, 1, START_TIME, START_TIME, True),
            (None, 2, 1, 0, 2, 2, 2, None, None, False),
        ]
    )


def test_match_audit_reports_join_fanout_for_duplicate_and_null_urls(answer):
    extract = make_json_lines({"URL": "a"}, {"url": "a"}, {}, {"url": "A"}, [])
    news = [(None, None, None, url) for url in ("a", "a", "a", None, None, "b")]
    assert answer(
        queries.report_match_audit, extract_lines=extract, news_articles=news
    ) == to_multiset(
        [
            ("a", 2, 3, 6, "both"),
            (None, 1, 2, 2, "both"),
            ("A", 1, 0, 0, "extract_only"),
            ("b", 0, 1, 0, "table_only"),
        ]
    )


def test_field_comparison_is_null_safe_and_ignores_timezone_offset(answer):
    extract = make_json_lines(
        {"url": "u", "source": "Wire", "publishedAt": "2025-04-21T00:00+05:00"}, {}
    )
    news = [(None, "Wire", START_TIME, "u")] * 2 + [
        ("", "Wire", START_TIME + MICROSECOND, "u"),
        (None,) * 4,
    ]
    actual = answer(
        queries.report_field_conflicts, extract_lines=extract, news_articles=news
    )
    assert actual == to_multiset([("Wire", 3, 1, 0, 1, 1)])
