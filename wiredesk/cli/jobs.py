"""CLI jobs: thin wrappers that open input and output locations and delegate to the library."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wiredesk.catalog import QUERIES
from wiredesk.curation import archive, versions
from wiredesk.errors import SetupError
from wiredesk.functions.values import total
from wiredesk.models import classifier
from wiredesk.monitoring.topic import find_invalid_messages
from wiredesk.operators.records import get_loadable_records
from wiredesk.plans import loading, reporting
from wiredesk.plans.flow import Flow
from wiredesk.plans.ingest import poll_feeds, publish_polls
from wiredesk.sources import storage
from wiredesk.sources.catalog_table import CatalogTable
from wiredesk.sources.extract import read_lines
from wiredesk.sources.feed import stream_responses
from wiredesk.sources.stage import CSV_PATTERN, ArchivedStage, FolderStage, Stage
from wiredesk.sources.topic import open_topic
from wiredesk.sources.warehouse import NEWS_TABLE, WIDE_TABLE, Warehouse
from wiredesk.streaming import (
    alerts,
    articles,
    bounded,
    delivery,
    lateness,
    sessions,
    volume,
)
from wiredesk.streaming.landing import start_landing
from wiredesk.streaming.running import await_queries

LIVE_VIEWS = {
    "versions": articles.start_new_versions,
    "latest": articles.start_latest_articles,
    "breaking": volume.start_breaking_headlines,
    "sessions": sessions.start_url_sessions,
    "late": lateness.start_late_messages,
}
SCORERS = {"category": classifier.categorise, "tone": classifier.score_tone}


def fetch(
    spark: SparkSession,
    feeds: str,
    endpoint: str,
    responses: str,
    connections: int | None = None,
) -> None:
    """Poll each configured feed once and save the responses."""
    poll_feeds(_read_parquet(spark, feeds), endpoint, responses, connections)


def ingest(
    spark: SparkSession,
    responses: str,
    topic: str,
    checkpoint: str,
    page_size: int | None = None,
) -> None:
    """Publish articles from new poll responses to the topic."""
    results = publish_polls(
        stream_responses(spark, responses), open_topic(topic), checkpoint, page_size
    )
    print(json.dumps(dict(results.groupBy("status").count().collect())))


def land(
    spark: SparkSession,
    topic: str,
    stage: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append the topic's new messages to the stage as CSV files."""
    await_queries(
        start_landing(open_topic(topic).stream(spark), stage, checkpoint, every)
    )


def rebuild(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    namespace: str | None = None,
    archived: bool = False,
    pattern: str = CSV_PATTERN,
    skip_header: bool = False,
) -> None:
    """Create or replace both tables and run a full load from the stage."""
    source_stage = _create_stage(spark, stage, archived, pattern, skip_header)
    loading.rebuild_warehouse(source_stage, Warehouse(spark, warehouse, namespace))


def load(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    namespace: str | None = None,
    table: str = NEWS_TABLE,
    archived: bool = False,
    pattern: str = CSV_PATTERN,
    skip_header: bool = False,
) -> None:
    """Incrementally load new staged files into a table and print the totals."""
    source_stage = _create_stage(spark, stage, archived, pattern, skip_header)
    totals = loading.run_scheduled_load(
        source_stage, Warehouse(spark, warehouse, namespace), table
    )
    print(json.dumps(totals.first().asDict()))


def enrich(
    spark: SparkSession,
    warehouse: str,
    directory: str,
    namespace: str | None = None,
    generated_at: datetime | None = None,
) -> None:
    """Overwrite the wide table with news rows enriched with source metadata."""
    db = Warehouse(spark, warehouse, namespace)
    news = db.read(NEWS_TABLE)
    sources = _read_parquet(spark, directory)
    with db.replacing(WIDE_TABLE) as wide_table:
        loading.populate_wide_table(news, sources, wide_table, generated_at)


def backfill(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    namespace: str | None = None,
    archived: bool = False,
) -> None:
    """Backfill the news table's missing rows from previously loaded files."""
    table = Warehouse(spark, warehouse, namespace).table()
    added_rows = loading.backfill_table(_create_stage(spark, stage, archived), table)
    print(json.dumps({"rows_added": added_rows.agg(total("added_copies")).first()[0]}))


def preview(
    spark: SparkSession,
    extract: str,
    warehouse: str | None = None,
    namespace: str | None = None,
    catalog_table: str | None = None,
) -> None:
    """Show the first rows of the extract, the news table and the resulting report."""
    inputs = read_lines(spark, extract), _read_news(
        spark, warehouse, namespace, catalog_table
    )
    cells = reporting.preview_inputs(*inputs).orderBy(
        "input_name", "row_no", "column_name"
    )
    for cell in cells.toLocalIterator():
        print(*cell, sep="\t")
    reporting.preview_report(*inputs).show()


def report(
    spark: SparkSession,
    extract: str,
    output: str,
    warehouse: str | None = None,
    namespace: str | None = None,
    catalog_table: str | None = None,
    single_file: bool = False,
    skip_null_urls: bool = False,
    store: bool = False,
) -> None:
    """Join the extract with the news table, or with any catalog table, and export the report."""
    if store and not warehouse:
        raise SetupError("--store needs --warehouse")
    news = _read_news(spark, warehouse, namespace, catalog_table)
    report_df = reporting.build_report(
        read_lines(spark, extract), news, not skip_null_urls
    )
    if store:
        report_df = Warehouse(spark, warehouse, namespace).store(
            reporting.REPORT_NAME, report_df
        )
    print(reporting.export_report(report_df, output, single_file))


def run(
    spark: SparkSession,
    responses: str,
    home: str,
    topic: str | None = None,
    extract: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> None:
    """Publish, land and load new poll responses, then export the report if an extract is given."""
    flow = Flow.under(spark, home, open_topic(topic) if topic else None)
    polls = stream_responses(spark, responses)
    if extract is None:
        flow.run(polls)
    else:
        report_dir = output or storage.join_path(home, "report")
        print(
            flow.run_with_report(
                polls, read_lines(spark, extract), report_dir, single_file
            )
        )


def follow(
    spark: SparkSession,
    topic: str,
    home: str,
    every: str | None = None,
    catalog_table: str | None = None,
    extract: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> None:
    """Land and load the topic concurrently; given an extract, export a report after each load."""
    target = CatalogTable(spark, catalog_table) if catalog_table else None
    flow = Flow.under(spark, home, open_topic(topic))
    messages = flow.topic.stream(spark)
    if extract:
        lines = read_lines(spark, extract)
        report_dir = output or storage.join_path(home, "report")
        refresh = reporting.make_report_refresher(
            lines, flow.table, report_dir, single_file, target
        )
        flow.follow(messages, every, lambda: print(refresh()))
    elif target:
        flow.follow(messages, every, lambda: target.catch_up(flow.table))
    else:
        flow.follow(messages, every)


def live(
    spark: SparkSession, view: str, topic: str, output: str, every: str | None = None
) -> None:
    """Maintain a live table whose only input is the topic."""
    await_queries(LIVE_VIEWS[view](open_topic(topic).stream(spark), output, every))


def live_volume(
    spark: SparkSession,
    topic: str,
    directory: str,
    output: str,
    every: str | None = None,
    partitions: int | None = None,
    late_minutes: int = 10,
) -> None:
    """Maintain hourly counts per source category, using a watermark if --partitions is set."""
    stream_args = (
        open_topic(topic).stream(spark),
        _read_parquet(spark, directory),
        output,
    )
    if partitions is None:
        await_queries(volume.start_hourly_volume(*stream_args, every))
    else:
        max_lateness = timedelta(minutes=late_minutes)
        await_queries(
            bounded.start_bounded_volume(*stream_args, partitions, every, max_lateness)
        )


def live_alerts(
    spark: SparkSession, topic: str, rules: str, output: str, every: str | None = None
) -> None:
    """Emit alerts for messages that match the keyword rules."""
    await_queries(
        alerts.start_keyword_alerts(
            open_topic(topic).stream(spark), _read_parquet(spark, rules), output, every
        )
    )


def live_delivery(
    spark: SparkSession,
    responses: str,
    topic: str,
    output: str,
    every: str | None = None,
) -> None:
    """Verify that polled articles are delivered to the topic."""
    polls = stream_responses(spark, responses)
    messages = open_topic(topic).stream(spark)
    await_queries(delivery.start_poll_delivery(polls, messages, output, every))


def compact(
    spark: SparkSession, stage: str, output: str, archived: bool = False
) -> None:
    """Compact the stage into a typed archive partitioned by day."""
    archive.compact_stage(_create_stage(spark, stage, archived), output)


def dedup(spark: SparkSession, warehouse: str, namespace: str | None = None) -> None:
    """Deduplicate the news table's rows and store the latest row per URL."""
    db = Warehouse(spark, warehouse, namespace)
    db.store(versions.CURRENT_TABLE, versions.deduplicate(db.read(NEWS_TABLE)))


def upsert(
    spark: SparkSession, stage: str, output: str, archived: bool = False
) -> None:
    """Upsert the staged records into a table of current articles."""
    versions.merge_articles(
        get_loadable_records(_create_stage(spark, stage, archived).scan()), output
    )


def history(
    spark: SparkSession, topic: str, warehouse: str, namespace: str | None = None
) -> None:
    """Store the version history of each headline on the topic."""
    title_history = versions.build_title_history(open_topic(topic).read(spark))
    Warehouse(spark, warehouse, namespace).store(versions.HISTORY_TABLE, title_history)


def dead_letters(spark: SparkSession, topic: str, output: str) -> None:
    """Write the topic's invalid messages, with their raw bytes, to a new folder."""
    find_invalid_messages(open_topic(topic).read(spark)).write.parquet(output)


def train(
    spark: SparkSession, label: str, labels: str, cutoff: datetime, model: str
) -> None:
    """Train a category or tone classifier on editor labels and save it to a new folder."""
    classifier.train_classifier(_read_parquet(spark, labels), label, cutoff, model)


def score(
    spark: SparkSession,
    label: str,
    model: str,
    warehouse: str,
    namespace: str | None = None,
) -> None:
    """Score the news table's headlines with a saved model and store the result."""
    db = Warehouse(spark, warehouse, namespace)
    predictions = SCORERS[label](
        db.read(NEWS_TABLE), classifier.HeadlineClassifier.load(model)
    )
    db.store(f"headline_{label}", predictions)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a query on a dataset folder; write it to a new Parquet folder or show its first rows."""
    result = QUERIES[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def queries(_: SparkSession) -> None:
    """List the available queries."""
    for name, function in QUERIES.items():
        print(f"{name:28}{function.__doc__}")


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    storage.require_exists(spark, location, "table")
    return spark.read.parquet(location)


def _read_news(
    spark: SparkSession,
    warehouse: str | None,
    namespace: str | None,
    catalog_table: str | None,
) -> DataFrame:
    if catalog_table:
        return CatalogTable(spark, catalog_table).rows()
    if not warehouse:
        raise SetupError("give --warehouse or --catalog-table")
    return Warehouse(spark, warehouse, namespace).read(NEWS_TABLE)


def _create_stage(
    spark: SparkSession,
    location: str,
    archived: bool,
    pattern: str = CSV_PATTERN,
    skip_header: bool = False,
) -> Stage:
    if archived:
        return ArchivedStage(_read_parquet(spark, location), pattern, skip_header)
    return FolderStage(spark, location, pattern, skip_header)


_PIPELINE_JOBS = (
    fetch,
    ingest,
    land,
    rebuild,
    load,
    enrich,
    preview,
    report,
    run,
    follow,
)
_STREAMING_JOBS = (live, live_volume, live_alerts, live_delivery)
_MAINTENANCE_JOBS = (
    backfill,
    compact,
    dedup,
    upsert,
    history,
    dead_letters,
    train,
    score,
)
JOBS = (*_PIPELINE_JOBS, *_STREAMING_JOBS, *_MAINTENANCE_JOBS, query, queries)
