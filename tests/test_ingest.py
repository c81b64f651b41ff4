"""Tests for fetching, validating and publishing polls. Malformed bodies and the API key are fake."""

import io
import json
from datetime import datetime, timezone
from itertools import product
from urllib.error import HTTPError

import pytest

from tests import by_hand
from tests.building import (
    append_parquet_file,
    article,
    make_df,
    message,
    make_feed_response,
    write_files,
)
from tests.comparing import to_multiset
from tests.failures import stop_before_commit
from wiredesk.operators.messages import decode_messages
from wiredesk.operators.polls import poll_outcomes, polled_articles
from wiredesk.plans import steps
from wiredesk.plans.ingest import poll_feeds, publish_polls
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.sources.dataset import read_table
from wiredesk.sources.feed import (
    KEY_VARIABLE,
    fetch_replies,
    read_reply_files,
    read_responses,
    stream_responses,
)
from wiredesk.sources.files import BATCH_BYTES_SETTING
from wiredesk.sources.topic import (
    FolderTopic,
    KafkaTopic,
    rename_kafka_columns,
    open_topic,
)

SOURCES = [
    "null",
    '"Wire"',
    '"{}"',
    '""',
    "[]",
    "{}",
    '{"name":"Wire"}',
    '{"name":{"b":null,"a":1}}',
]
ELEMENTS = [
    *("null", '"{}"', "[]", "7", "{}", '{"Title":"x","meta":{"source":null}}'),
    '{"title":"first","title":"\\null and void","url":5}',
    *(f'{{"title":"t","source":{source}}}' for source in SOURCES),
    *(
        f'{{"source":{first},"source":{last}}}'
        for first, last in product(SOURCES, repeat=2)
    ),
]
ARTICLES_VALUES = ["null", '"[]"', '""', "{}", "[]", '[{"url":"u"}]']
RESPONSE_BODIES = [
    *(
        None,
        "",
        "null",
        "{}",
        "[{}]",
        "{oops",
        '{"articles":[]} x',
        '{"Articles":null}',
    ),
    *(f'{{"articles":{value}}}' for value in ARTICLES_VALUES),
    *(
        f'{{"articles":{first},"articles":{last}}}'
        for first, last in product(ARTICLES_VALUES, repeat=2)
    ),
    *(f'{{"articles":[{json.dumps(article("u"))},{element}]}}' for element in ELEMENTS),
]


def test_poll_validation_accepts_or_rejects_entire_response(spark):
    responses = make_df(
        spark,
        "feed_responses",
        [make_feed_response(n, body) for n, body in enumerate(RESPONSE_BODIES)],
    )
    expected = list(map(by_hand.poll_articles, RESPONSE_BODIES))

    sent_counts = dict(
        poll_outcomes(responses).select("poll_id", "articles_sent").collect()
    )
    assert sent_counts == {
        n: None if rows is None else len(rows) for n, rows in enumerate(expected)
    }
    assert to_multiset(
        polled_articles(responses).select("poll_id", "list_rank", *ARTICLE_COLUMNS)
    ) == to_multiset(
        (n, rank, *row)
        for n, rows in enumerate(expected)
        for rank, row in enumerate(rows or [], 1)
    )


def test_poll_succeeds_only_with_2xx_status(spark):
    statuses = [None, 199, 200, 299, 300, 503]
    responses = make_df(
        spark,
        "feed_responses",
        [make_feed_response(n, [], status) for n, status in enumerate(statuses)],
    )
    outcomes = poll_outcomes(responses).orderBy("poll_id").collect()
    assert [row.status_code for row in outcomes] == [500, 500, 200, 200, 500, 500]
    assert all(bool(row.message) == (row.status == "error") for row in outcomes)


def test_invalid_article_beyond_page_size_fails_poll(spark):
    articles = [article("a"), article("b"), article("c")]
    responses = make_df(
        spark,
        "feed_responses",
        [make_feed_response(1, articles), make_feed_response(2, [*articles, None])],
    )
    assert to_multiset(
        polled_articles(responses, page_size=2).select("poll_id", "url")
    ) == to_multiset([(1, "a"), (1, "b")])


def test_malformed_message_decodes_to_null_fields(spark):
    malformed = [
        None,
        b"",
        b'{"title":"\xff"}',
        '[{"title":"A"}]',
        '{"title":"A"',
        {"Title": "A"},
    ]
    values = [
        *malformed,
        {"title": 5, "source": {"name": "Wire"}, "url": " u ", "extra": 1},
    ]
    messages = make_df(
        spark, "topic_messages", [message(n, value) for n, value in enumerate(values)]
    )
    assert to_multiset(
        decode_messages(messages).select(*ARTICLE_COLUMNS)
    ) == to_multiset(
        [(None,) * 4] * len(malformed) + [("5", '{"name":"Wire"}', None, " u ")]
    )


def test_each_poll_is_published_once_with_null_fields_and_no_key(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for polls in (
        [make_feed_response(1, [{"title": "É"}]), make_feed_response(2, "{oops")],
        [],
        [make_feed_response(3, [{"title": "É"}])],
    ):
        input_dir = append_parquet_file(tmp_path / "responses", "feed_responses", polls)
        outcomes = publish_polls(
            stream_responses(spark, input_dir), topic, str(tmp_path / "job")
        )

    expected_payload = {"title": "É", "source": None, "publishedAt": None, "url": None}
    assert [
        (m.msg_key, json.loads(m.msg_value)) for m in topic.read(spark).collect()
    ] == [(None, expected_payload)] * 2
    assert to_multiset(outcomes.select("poll_id", "articles_sent")) == to_multiset(
        [(1, 1), (2, None), (3, 1)]
    )


def test_ingest_steps_match_reference_implementation(spark, awkward_dir):
    ok_responses = read_table(spark, awkward_dir, "feed_responses").where(
        "http_status BETWEEN 200 AND 299"
    )
    articles = {
        row.poll_id: by_hand.poll_articles(row.body) for row in ok_responses.collect()
    }
    valid_polls = {
        poll_id: rows for poll_id, rows in articles.items() if rows is not None
    }
    expected = {
        (poll_id, rank): row
        for poll_id, rows in valid_polls.items()
        for rank, row in enumerate(rows, 1)
    }

    parsed = steps.parse_response(spark, awkward_dir).where("failure IS NULL").collect()
    assert {row.poll_id: row.articles for row in parsed} == {
        poll_id: len(rows) for poll_id, rows in valid_polls.items()
    }
    unnested = steps.unnest_articles(spark, awkward_dir).collect()
    urls = {
        (row.poll_id, row.list_rank): json.loads(row.article).get("url")
        for row in unnested
    }
    assert urls == {key: row[3] for key, row in expected.items()}
    encoded = steps.encode_message(spark, awkward_dir).collect()
    assert {
        row[:2]: tuple(json.loads(row.message_text).values()) for row in encoded
    } == expected
    published = steps.topic_publish(spark, awkward_dir).collect()
    assert to_multiset(row[2:] for row in published) == to_multiset(
        row[2:] for row in encoded
    )


def test_response_numbers_preserve_literal_format(spark):
    body = '{"articles":[{"publishedAt":1745314200.50,"source":{"name":["🚨"]}}]}'
    articles = polled_articles(
        make_df(spark, "feed_responses", [make_feed_response(1, body)])
    )
    assert to_multiset(articles.select("source", "publishedat")) == to_multiset(
        [('["🚨"]', "1745314200.50")]
    )


def test_publish_records_failures_and_restarts_without_duplicates(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    unwritable_topic = FolderTopic(
        write_files(tmp_path, {"a file": ""}) + "/a file/topic"
    )

    def publish(target, *polls):
        input_dir = append_parquet_file(tmp_path / "responses", "feed_responses", polls)
        return publish_polls(
            stream_responses(spark, input_dir), target, str(tmp_path / "job")
        )

    with stop_before_commit("receipts"):
        publish(topic, make_feed_response(1, [article("a"), article("b")]))
    with stop_before_commit("poll_outcomes"):
        publish(topic)
    publish(
        unwritable_topic,
        make_feed_response(2, [article("lost")]),
        make_feed_response(3, []),
        make_feed_response(4, "{oops"),
    )
    outcomes = publish(topic, make_feed_response(5, [article("c")]))
    assert to_multiset(
        outcomes.select("poll_id", "failed_step", "articles_sent")
    ) == to_multiset(
        [
            (1, None, 2),
            (2, "publish", None),
            (3, "publish", None),
            (4, "fetch", None),
            (5, None, 1),
        ]
    )
    published = decode_messages(topic.read(spark)).select(
        "msg_partition", "msg_offset", "url"
    )
    assert to_multiset(published) == to_multiset(
        [(0, 0, "a"), (0, 1, "b"), (0, 2, "c")]
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(BATCH_BYTES_SETTING, 1)
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, tiny_batches):
    for poll_id in range(3):
        input_dir = append_parquet_file(
            tmp_path / "responses",
            "feed_responses",
            [make_feed_response(poll_id, [article("u")])],
        )
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_polls(stream_responses(spark, input_dir), topic, str(tmp_path / "job"))
    assert (
        topic.read(spark).count()
        == len(list((tmp_path / "job" / "receipts").iterdir()))
        == 3
    )
    assert int(
        KafkaTopic("one:9092", "headlines").stream_options(spark)[
            "maxOffsetsPerTrigger"
        ]
    )


def test_poll_feeds_saves_responses_and_failures(spark, tmp_path):
    site_dir = write_files(
        tmp_path / "site", {"us-10.json": '{"articles":[{"title":"É"}]}'}
    )
    feeds = make_df(
        spark,
        "feed_id BIGINT, country STRING, page_size INT",
        [(1, "us", 10), (2, "zz", 10)],
    )
    output_dir = str(tmp_path / "responses")
    for _ in range(2):
        poll_feeds(
            feeds, f"file://{site_dir}/{{country}}-{{page_size}}.json", output_dir
        )

    responses = read_responses(spark, output_dir)
    assert to_multiset(responses.select("feed_id", "http_status")) == to_multiset(
        [(1, 200), (2, None)] * 2
    )
    assert responses.select("poll_id").distinct().count() == 4
    assert to_multiset(polled_articles(responses).select("title")) == to_multiset(
        [("É",)] * 2
    )


def test_http_errors_preserve_status_and_timeouts_return_nulls(spark):
    def fake_open_url(url, timeout):
        if url.endswith("country=slow"):
            raise TimeoutError(timeout)
        raise HTTPError(url, 429, "Too Many Requests", None, io.BytesIO(url.encode()))

    polls = make_df(spark, "poll_id BIGINT, country STRING", [(1, "slow"), (2, "a&b")])
    responses = fetch_replies(
        polls, "https://feed.example/?country={country}", open_url=fake_open_url
    )
    assert to_multiset(responses.drop("country")) == to_multiset(
        [(1, None, None), (2, 429, "https://feed.example/?country=a%26b")]
    )


def test_api_key_is_read_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, KEY_VARIABLE, "made-up-key")
    site_dir = write_files(tmp_path, {"made-up-key": "{}"})
    responses = fetch_replies(
        make_df(spark, "poll_id BIGINT", [(1,)]), f"file://{site_dir}/{{key}}", 1
    )
    assert to_multiset(responses) == to_multiset([(1, 200, "{}")])


def test_reads_multiline_response_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"day/a.json": '{\n"articles": [{}, {}]\n}', "b.json": "<html>"}
    )
    outcomes = poll_outcomes(read_reply_files(spark, input_dir))
    assert to_multiset(outcomes.select("status", "articles_sent")) == to_multiset(
        [("success", 2), ("error", None)]
    )


def test_empty_http_error_and_undecodable_responses_are_failed_polls(spark, tmp_path):
    error_response = 'HTTP/1.1 503 Busy\r\nRetry-After: 5\r\n\r\n{"articles":[]}'
    input_dir = write_files(tmp_path, {"_empty": "", "refused": error_response})
    (tmp_path / "latin").write_bytes('{"articles":[{"title":"É"}]}'.encode("latin-1"))
    assert to_multiset(
        read_reply_files(spark, input_dir).drop("poll_id")
    ) == to_multiset(
        [
            ("_empty", None, None),
            ("refused", 503, '{"articles":[]}'),
            ("latin", 200, None),
        ]
    )
    responses = fetch_replies(
        make_df(spark, "poll_id BIGINT", [(1,)]), f"file://{input_dir}/latin", 1
    )
    assert to_multiset(responses) == to_multiset([(1, 200, None)])


def test_kafka_uri_opens_topic_at_earliest_offset():
    topic = open_topic("kafka://one:9092,two:9092/headlines")
    assert topic == KafkaTopic("one:9092,two:9092", "headlines")
    expected = {
        "subscribe": "headlines",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= topic.reader_options().items()
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": topic.brokers,
        "topic": "headlines",
    }
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")


def test_kafka_records_map_to_topic_message_schema(spark):
    sent_at = datetime(2025, 4, 21)
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records = make_df(
        spark, schema, [(None, b"{}", 0, 7, sent_at.replace(tzinfo=timezone.utc))]
    )
    assert to_multiset(rename_kafka_columns(records)) == to_multiset([message(7, "{}")])
