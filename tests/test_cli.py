"""End-to-end CLI tests against the local filesystem."""

import csv
import json

import pytest

from tests.building import (
    START_TIME,
    append_parquet_file,
    article,
    make_df,
    message,
    make_feed_response,
    write_files,
)
from wiredesk import cli
from wiredesk.cli.jobs import JOBS
from wiredesk.curation.archive import read_archive
from wiredesk.sources.batches import BatchTable
from wiredesk.sources.warehouse import WIDE_TABLE, Warehouse
from wiredesk.streaming.running import open_result_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands `~` to `tmp_path`, checks the exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inputs(tmp_path, spark):
    responses = [
        make_feed_response(1, [article("u1"), article("u2", time="soon")]),
        make_feed_response(2, None, status=None),
    ]
    append_parquet_file(tmp_path / "responses", "feed_responses", responses)
    append_parquet_file(
        tmp_path / "directory",
        "source_directory",
        [("Wire", "A wire service", None, None)],
    )
    write_files(tmp_path, {"extract.json": '{"Title": "Mine", "URL": "u1"}\n'})


def read_report_rows(path):
    with open(path.strip(), newline="", encoding="utf-8") as report:
        return [
            (row["title_x"], row["url"], row["publishedat_y"])
            for row in csv.DictReader(report)
        ]


def test_pipeline_runs_step_by_step(spark, run, inputs, tmp_path):
    ingest_output = run(
        "ingest --responses ~/responses --topic ~/topic --checkpoint ~/ingest"
    )
    assert json.loads(ingest_output) == {"success": 1, "error": 1}
    run("land --topic ~/topic --stage ~/stage --checkpoint ~/landing")
    run("load --stage ~/stage --warehouse ~/tables", exit_code=1)
    run("rebuild --stage ~/stage --warehouse ~/tables")
    assert (
        json.loads(run("load --stage ~/stage --warehouse ~/tables"))["files_processed"]
        == 0
    )

    report_path = run(
        "report --extract ~/extract.json --warehouse ~/tables --output ~/out --single-file --store"
    )
    assert read_report_rows(report_path) == [("Mine", "u1", "2025-04-20 09:30:00")]
    run("enrich --warehouse ~/tables --directory ~/directory --generated-at 2025-05-05")
    run("dedup --warehouse ~/tables")
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    assert [row.source_description for row in warehouse.read(WIDE_TABLE).collect()] == [
        "A wire service"
    ]
    assert (
        warehouse.read("current_articles").count()
        == warehouse.read("final_report").count()
        == 1
    )


def test_full_pipeline_command_with_live_and_dead_letter_jobs(
    spark, run, inputs, tmp_path
):
    report_path = run(
        "run --responses ~/responses --home ~/home --extract ~/extract.json --single-file"
    )
    assert read_report_rows(report_path) == [("Mine", "u1", "2025-04-20 09:30:00")]

    run("live --view latest --topic ~/home/topic --output ~/latest")
    assert open_result_table(spark, str(tmp_path / "latest")).read().count() == 2
    run("dead-letters --topic ~/home/topic --output ~/dead")
    (dead_letter,) = spark.read.parquet(str(tmp_path / "dead")).collect()
    assert (dead_letter.reason, json.loads(dead_letter.msg_value)["url"]) == (
        "bad_time",
        "u2",
    )


def test_topic_consumers_and_downstream_jobs(spark, run, inputs, tmp_path):
    payload = {
        "title": "Storm ends",
        "source": "Wire",
        "publishedAt": "2025-04-21",
        "url": "u1",
    }
    append_parquet_file(tmp_path / "topic", "topic_messages", [message(1, payload)])
    append_parquet_file(tmp_path / "rules", "alert_rules", [(1, "storm", None)])

    run("live-volume --topic ~/topic --directory ~/directory --output ~/volume")
    run("live-alerts --topic ~/topic --rules ~/rules --output ~/alerts")
    run("live-delivery --topic ~/topic --responses ~/responses --output ~/delivery")
    result_tables = [
        open_result_table(spark, str(tmp_path / name))
        for name in ("volume", "alerts", "delivery")
    ]
    assert [table.read().count() for table in result_tables] == [1, 1, 2]

    run("follow --topic ~/topic --home ~/home")
    run("compact --stage ~/home/stage --output ~/archive")
    run("upsert --stage ~/home/stage --output ~/current")
    run("history --topic ~/topic --warehouse ~/home/warehouse")
    output_dfs = [
        read_archive(spark, str(tmp_path / "archive")),
        BatchTable.open(spark, str(tmp_path / "current")).read(),
        Warehouse(spark, str(tmp_path / "home" / "warehouse")).read("headline_history"),
    ]
    assert [row.title for df in output_dfs for row in df.collect()] == [
        "Storm ends"
    ] * 3


def test_follow_appends_to_existing_table_and_exports_report(
    spark, run, inputs, tmp_path
):
    existing_df = make_df(spark, "news_articles", [("Old", "Wire", START_TIME, "u1")])
    existing_df.write.saveAsTable("desk_news")
    append_parquet_file(
        tmp_path / "topic",
        "topic_messages",
        [message(1, {"title": "New", "url": "u1"})],
    )
    input_args = "--catalog-table desk_news --extract ~/extract.json"
    expected = [("Mine", "u1", ""), ("Mine", "u1", "2025-04-21 00:00:00")]
    for command in ["follow --topic ~/topic --home ~/home"] * 2 + [
        "report --output ~/out"
    ]:
        export_paths = run(f"{command} {input_args} --single-file").splitlines()
        assert sorted(read_report_rows(export_paths[-1])) == expected
    assert {"extract\t1\tTitle\tMine", "table\t2\ttitle\tOld"} <= set(
        run(f"preview {input_args}").splitlines()
    )
    run("preview --catalog-table absent --extract ~/extract.json", exit_code=1)
    backfill_output = run("backfill --stage ~/home/stage --warehouse ~/home/warehouse")
    assert json.loads(backfill_output) == {"rows_added": 0}


def test_trained_model_scores_fetched_headlines(spark, run, tmp_path):
    write_files(
        tmp_path,
        {"site/us.json": json.dumps({"articles": [article("u", "Cup final")]})},
    )
    append_parquet_file(
        tmp_path / "feeds", "feed_responses", [make_feed_response(1, None)]
    )
    labels = [
        (1, "Cup draw", "sports", None, START_TIME),
        (2, "Vote ends", "politics", None, START_TIME),
    ]
    append_parquet_file(tmp_path / "labels", "headline_labels", labels)

    run(
        "fetch --feeds ~/feeds --endpoint file://~/site/{country}.json --responses ~/polls"
    )
    run("run --responses ~/polls --home ~/home")
    run("train --label category --labels ~/labels --cutoff 2025-05-01 --model ~/model")
    run("score --label category --model ~/model --warehouse ~/home/warehouse")
    scored_df = Warehouse(spark, str(tmp_path / "home" / "warehouse")).read(
        "headline_category"
    )
    assert [(row.title, row.category) for row in scored_df.collect()] == [
        ("Cup final", "sports")
    ]


def test_runs_named_query_on_dataset_directory(spark, run, awkward_dir, tmp_path):
    assert "stage_file_count" in run("queries")
    run(f"query --name stage_file_count --data {awkward_dir} --output ~/out")
    assert spark.read.parquet(str(tmp_path / "out")).first().files_staged == 33
    run("query --name stage_file_count --data ~/absent", exit_code=1)


@pytest.mark.parametrize("job", JOBS)
def test_job_help_includes_description(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
