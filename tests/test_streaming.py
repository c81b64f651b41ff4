"""Tests that streaming results are independent of input batching and restarts."""

import random
import time
import uuid
from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from tests import awkward
from tests.building import (
    CSV_HEADER,
    append_parquet_file,
    article,
    extract,
    make_df,
    message,
    minutes_after_start,
    make_feed_response,
    write_files,
)
from tests.comparing import assert_matches_sql, to_multiset
from tests.failures import delete_last_commit, stop_before_commit
from wiredesk.plain_sql import load_statement
from wiredesk.plans.flow import Flow
from wiredesk.sources.batches import BatchTable
from wiredesk.sources.dataset import read_tables
from wiredesk.sources.exports import read_export
from wiredesk.sources.feed import stream_responses
from wiredesk.sources.topic import FolderTopic
from wiredesk.streaming.alerts import start_keyword_alerts
from wiredesk.streaming.articles import start_latest_articles, start_new_versions
from wiredesk.streaming.bounded import start_bounded_volume
from wiredesk.streaming.delivery import start_poll_delivery
from wiredesk.streaming.landing import read_landed, start_landing
from wiredesk.streaming.lateness import start_late_messages
from wiredesk.streaming.running import await_queries, open_result_table, stopping
from wiredesk.streaming.sessions import start_url_sessions
from wiredesk.streaming.spans import build_time_range_filter
from wiredesk.streaming.volume import start_breaking_headlines, start_hourly_volume

STREAMING_JOBS = {
    "stream_drop_repeats": (start_new_versions,),
    "stream_latest_articles": (start_latest_articles,),
    "stream_hourly_volume": (start_hourly_volume, "source_directory"),
    "stream_breaking_headlines": (start_breaking_headlines,),
    "stream_url_sessions": (start_url_sessions,),
    "stream_late_messages": (start_late_messages,),
    "stream_keyword_alerts": (start_keyword_alerts, "alert_rules"),
}


def split_into_three_batches(table_name: str, shuffled: bool = True) -> list[list]:
    rows = awkward.generate_tables()[table_name]
    if shuffled:
        random.Random(1).shuffle(rows)
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, awkward_dir, early_folds, tmp_path, name
):
    start_job, *table_names = STREAMING_JOBS[name]
    batch_1, batch_2, batch_3 = split_into_three_batches(
        "topic_messages", shuffled=name != "stream_late_messages"
    )
    job_path = str(tmp_path / "job")

    def run_job(messages):
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        )
        await_queries(
            start_job(
                topic.stream(spark),
                *read_tables(spark, awkward_dir, *table_names),
                job_path,
            )
        )

    run_job(batch_1)
    delete_last_commit(tmp_path / "job" / "checkpoint")
    with stop_before_commit("result"):
        run_job(batch_2)
    run_job(batch_3)
    assert_matches_sql(
        open_result_table(spark, job_path).read(), load_statement(name), awkward_dir
    )


def test_poll_delivery_is_correct_when_either_stream_lags(
    spark, awkward_dir, early_folds, tmp_path
):
    poll_batches = split_into_three_batches("feed_responses")
    message_batches = split_into_three_batches("topic_messages")
    job_path = str(tmp_path / "job")

    def run_job(new_polls, new_messages):
        responses_df = stream_responses(
            spark, append_parquet_file(tmp_path / "polls", "feed_responses", new_polls)
        )
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_messages", new_messages)
        )
        await_queries(start_poll_delivery(responses_df, topic.stream(spark), job_path))

    run_job(poll_batches[0] + poll_batches[1], message_batches[0] + message_batches[1])
    with stop_before_commit("result"):
        run_job([], message_batches[2])
    run_job(poll_batches[2], [])
    run_job([], [])
    assert_matches_sql(
        open_result_table(spark, job_path).read(),
        load_statement("stream_poll_delivery"),
        awkward_dir,
    )


def test_late_message_merges_two_sessions(spark, tmp_path):
    job_path = str(tmp_path / "job")

    def run_and_get_sessions(*event_minutes):
        messages = [
            message(int(minute), {"url": "u"}, minute) for minute in event_minutes
        ]
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        )
        await_queries(start_url_sessions(topic.stream(spark), job_path))
        return to_multiset(open_result_table(spark, job_path).read().drop("url"))

    def make_session(start_minute, end_minute, message_count):
        return (
            minutes_after_start(start_minute),
            minutes_after_start(end_minute),
            message_count,
        )

    assert run_and_get_sessions(0, 60, 90.01) == to_multiset(
        [make_session(0, 0, 1), make_session(60, 60, 1), make_session(90.01, 90.01, 1)]
    )
    assert run_and_get_sessions(30) == to_multiset(
        [make_session(0, 60, 3), make_session(90.01, 90.01, 1)]
    )
    assert run_and_get_sessions(89, 500) == to_multiset(
        [make_session(0, 90.01, 5), make_session(500, 500, 1)]
    )


def test_alerts_are_deduplicated_across_restarts(spark, tmp_path):
    rules_df = make_df(spark, "alert_rules", [(1, "storm", None)])
    job_path = str(tmp_path / "job")
    for offset in (1, 2):
        messages = [message(offset, {"url": "u", "title": "Storm ends"}, offset)]
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        )
        await_queries(start_keyword_alerts(topic.stream(spark), rules_df, job_path))
    assert [
        open_result_table(spark, job_path).read_batch(batch_id).count()
        for batch_id in (0, 1)
    ] == [1, 0]


def test_running_query_updates_table_as_messages_arrive(spark, tmp_path):
    topic_path = tmp_path / "topic"
    job_path = str(tmp_path / "job")
    topic_path.mkdir()
    query = start_latest_articles(
        FolderTopic(str(topic_path)).stream(spark), job_path, "200 milliseconds"
    )
    with stopping(query):
        for count, title in enumerate(["Newest", "Late"], 1):
            append_parquet_file(
                topic_path,
                "topic_messages",
                [message(count, {"url": "u", "title": title}, -count)],
            )
            query.processAllAvailable()
            query.processAllAvailable()
            (row,) = open_result_table(spark, job_path).read().collect()
            assert (row.title, row.messages) == ("Newest", count)


def test_landing_resumes_without_data_loss_or_duplicates(spark, awkward_dir, tmp_path):
    stage_path = tmp_path / "stage"
    checkpoint_path = tmp_path / "checkpoint"
    for batch_index, messages in enumerate(
        [*split_into_three_batches("topic_messages"), []]
    ):
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        )
        await_queries(
            start_landing(topic.stream(spark), str(stage_path), str(checkpoint_path))
        )
        if batch_index == 1:
            delete_last_commit(checkpoint_path)

    assert_matches_sql(
        read_landed(spark, str(stage_path)),
        load_statement("land_topic_csv"),
        awkward_dir,
    )
    assert all(
        path.read_text(encoding="utf-8").startswith(CSV_HEADER)
        for path in stage_path.glob("*.csv")
    )


def test_loader_skips_uncommitted_landing_files(spark, tmp_path):
    flow = Flow.under(spark, str(tmp_path))
    uncommitted_file = f"part-00000-{uuid.uuid4()}-c000.csv"
    for offset in (1, 2):
        append_parquet_file(
            tmp_path / "topic",
            "topic_messages",
            [message(offset, {"title": "a\rb", "url": "u"})],
        )
        flow.follow(flow.topic.stream(spark))
        # Simulate a partial file left by a task that failed mid-write.
        write_files(
            tmp_path / "stage", {uncommitted_file: f"{CSV_HEADER}Cut off,Wire,,htt"}
        )
    landed_rows = [("a\rb", None, None, "u")] * 2
    assert to_multiset(flow.table.rows()) == to_multiset(landed_rows)

    manual_uploads = [
        "top.csv",
        "part-2.csv",
        "_late.csv",
        ".h.csv",
        "manual/a.csv",
        "_up/day/b.csv",
    ]
    write_files(tmp_path / "stage", dict.fromkeys(manual_uploads, "By hand"))
    for _ in range(2):
        flow.run(
            stream_responses(
                spark, append_parquet_file(tmp_path / "polls", "feed_responses", [])
            )
        )
        assert to_multiset(flow.table.rows()) == to_multiset(
            landed_rows + [("By hand", None, None, None)] * 6
        )


def test_slow_landing_does_not_trigger_callback_before_load(spark, tmp_path):
    flow = Flow.under(spark, str(tmp_path))
    row_counts = []
    append_parquet_file(
        tmp_path / "topic", "topic_messages", [message(1, {"url": "u"})]
    )

    @udf("binary")
    def delay_value(value):
        time.sleep(15)
        return value

    # The second run has nothing to load but still invokes the callback once.
    for _ in range(2):
        messages_df = flow.topic.stream(spark).withColumn(
            "msg_value", delay_value("msg_value")
        )
        flow.follow(
            messages_df, after_load=lambda: row_counts.append(flow.table.rows().count())
        )
    assert row_counts == [1, 1]


def test_time_range_filter_skips_gap_between_late_and_recent_messages(spark):
    def make_timestamps_df(*days):
        return make_df(
            spark,
            "at TIMESTAMP_NTZ",
            [(minutes_after_start(24 * 60 * day),) for day in days],
        )

    predicate = build_time_range_filter(
        make_timestamps_df(0, 7, 7.01), "at", "at", timedelta(hours=1)
    )
    assert to_multiset(
        make_timestamps_df(-1, 0.04, 0.05, 3, 6.9, 7, 7.05).where(predicate)
    ) == to_multiset(make_timestamps_df(0.04, 7, 7.05))


def test_hourly_window_closes_after_all_partitions_advance_past_it(spark, tmp_path):
    source_directory_df = make_df(spark, "source_directory", [])
    job_path = str(tmp_path / "job")

    def run_and_get_open_urls(*events):
        messages = [
            message(offset, {"url": url}, minute, partition)
            for partition, offset, minute, url in events
        ]
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        )
        await_queries(
            start_bounded_volume(
                topic.stream(spark), source_directory_df, job_path, partitions=2
            )
        )
        state_table = BatchTable.open(spark, f"{job_path}/open_urls")
        return {
            row.url
            for row in state_table.read_batch(state_table.last_batch()).collect()
        }

    assert run_and_get_open_urls(
        (0, 1, 5, "a"), (0, 2, 69.9, "b"), (0, 3, 59, None), (0, 4, 70, "b")
    ) == {"a", "b"}
    with stop_before_commit("result"):
        run_and_get_open_urls((0, 5, 59, "late"), (1, 1, 6, "a"), (1, 2, 70, "c"))
    assert run_and_get_open_urls((1, 3, 0, "a")) == {"b", "c"}
    assert to_multiset(open_result_table(spark, job_path).read()) == to_multiset(
        [
            (minutes_after_start(0), None, 3, 1, 1, 2),
            (minutes_after_start(60), None, 3, 2, 0, 0),
        ]
    )
    assert to_multiset(
        BatchTable.open(spark, f"{job_path}/too_late").read().drop("sent_at")
    ) == to_multiset([(0, 5, b'{"url": "late"}'), (1, 3, b'{"url": "a"}')])


def test_end_to_end_flow_can_be_rerun_after_failure(spark, tmp_path, caplog):
    title = 'Said "yes", then\nleft \\'

    def run_flow(*polls):
        responses_df = stream_responses(
            spark, append_parquet_file(tmp_path / "polls", "feed_responses", polls)
        )
        flow = Flow.under(spark, str(tmp_path / "home"))
        export = flow.run_with_report(
            responses_df, extract(spark, {"URL": "u"}), str(tmp_path / "report")
        )
        return to_multiset(
            read_export(spark, export).select("title_y", "publishedat_y")
        )

    assert run_flow(make_feed_response(0, None, status=None)) == to_multiset([])
    with stop_before_commit("ledger"):
        run_flow(
            make_feed_response(1, [article("u", title), article("u", time="soon")]),
            make_feed_response(2, [article("u")], status=503),
        )
    assert run_flow() == run_flow() == to_multiset([(title, "2025-04-20 09:30:00")])
    assert "2 polls have failed" in caplog.text
