"""Entry points that run the main pipeline's jobs on a dataset folder, using new scratch folders."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiredesk.operators.messages import decode_messages
from wiredesk.operators.polls import PAGE_SIZE, poll_outcomes, polled_articles
from wiredesk.operators.records import (
    summarize_by_file,
    validate_records,
    get_rejected_records,
)
from wiredesk.operators.reuse import stored
from wiredesk.plans import loading, reporting
from wiredesk.plans.flow import Flow
from wiredesk.plans.ingest import publish_polls
from wiredesk.schemas import ARTICLE_COLUMNS, REPORT_COLUMNS, STAGED_FILE_SCHEMA
from wiredesk.sources.backfill import replay_in_batches
from wiredesk.sources.catalog_table import CatalogTable
from wiredesk.sources.dataset import read_stage, read_table, stream_table, table_path
from wiredesk.sources.exports import export_csv, read_export
from wiredesk.sources.extract import describe_extract
from wiredesk.sources.feed import stream_responses
from wiredesk.sources.files import stream_files
from wiredesk.sources.stage import ArchivedStage
from wiredesk.sources.storage import join_path, create_scratch_folder
from wiredesk.sources.topic import FolderTopic
from wiredesk.sources.warehouse import (
    LOADED_TABLE_SCHEMAS,
    NEWS_TABLE,
    WIDE_TABLE,
    LoadedTable,
    Warehouse,
    create_scratch_warehouse,
)
from wiredesk.streaming.landing import read_landed, start_landing
from wiredesk.streaming.running import await_queries

REPORT_TIME = datetime(2025, 5, 5)


def ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the articles from valid polls and return the messages read back from the topic."""
    work_dir = create_scratch_folder(spark, "ingest")
    topic = FolderTopic(join_path(work_dir, "topic"))
    publish_polls(stream_table(spark, data_dir, "feed_responses"), topic, work_dir)
    return decode_messages(topic.read(spark)).select(*ARTICLE_COLUMNS)


def poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's status, with the number of articles sent or the cause of the error."""
    return poll_outcomes(read_table(spark, data_dir, "feed_responses"))


def page_cap(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the top `page_size` headlines of each valid poll, with their rank."""
    articles = polled_articles(read_table(spark, data_dir, "feed_responses"), page_size)
    return articles.select("poll_id", "list_rank", *ARTICLE_COLUMNS)


def land_topic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as CSV files and return the records read back from them."""
    work_dir = create_scratch_folder(spark, "landing")
    stage_dir = join_path(work_dir, "stage")
    messages = stream_table(spark, data_dir, "topic_messages")
    await_queries(start_landing(messages, stage_dir, join_path(work_dir, "checkpoint")))
    return read_landed(spark, stage_dir)


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their size, checksum, timestamp and eligibility for loading."""
    return read_stage(spark, data_dir, for_parsing=False).listing()


def stage_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged CSV records as raw strings, before casting or validation."""
    records = read_stage(spark, data_dir).scan()
    return records.where("is_record").select("file_path", *ARTICLE_COLUMNS)


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole stage into an empty news table and return its rows."""
    table = create_scratch_warehouse(spark).create_table()
    loading.load_records(read_stage(spark, data_dir).scan(), table)
    return table.rows()


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return them with their source file and rejection reason."""
    rejected_df = get_rejected_records(
        validate_records(read_stage(spark, data_dir).scan())
    )
    return stored(rejected_df, "quarantine")


def load_file_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-file results that a full load of the stage would produce."""
    return summarize_by_file(validate_records(read_stage(spark, data_dir).scan()))


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both tables, rebuild them from the stage, and return the union of their rows."""
    warehouse = create_scratch_warehouse(spark)
    for name in LOADED_TABLE_SCHEMAS:
        loading.create_table_from_existing(
            warehouse, name, table_path(spark, data_dir, "news_articles")
        )
    loading.rebuild_warehouse(read_stage(spark, data_dir), warehouse)
    tables = [
        warehouse.read(name).select(lit(name).alias("table_name"), "*")
        for name in LOADED_TABLE_SCHEMAS
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files into the news table and return the run's totals."""
    warehouse = create_scratch_warehouse(spark)
    _bootstrap_news_table(warehouse, data_dir)
    return loading.run_scheduled_load(read_stage(spark, data_dir), warehouse)


def incremental_load(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Load pending files incrementally over several runs and return the final news table."""
    table = _bootstrap_news_table(create_scratch_warehouse(spark), data_dir)
    input_dir = create_scratch_folder(spark, "arriving-files")
    for _ in replay_in_batches(
        read_table(spark, data_dir, "staged_files"), "modified_at", input_dir, runs
    ):
        _load_arrived_files(input_dir, table)
    return table.rows()


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the news table's missing rows from already loaded files and return those rows."""
    table = _bootstrap_news_table(create_scratch_warehouse(spark), data_dir)
    return loading.backfill_table(read_stage(spark, data_dir), table)


def source_enrich(
    spark: SparkSession, data_dir: str, generated_at: datetime | None = REPORT_TIME
) -> DataFrame:
    """Populate the wide table with the articles, their source description and the run timestamp."""
    table = create_scratch_warehouse(spark).create_table(WIDE_TABLE)
    articles = read_table(spark, data_dir, "news_articles")
    loading.populate_wide_table(
        articles, read_table(spark, data_dir, "source_directory"), table, generated_at
    )
    return table.rows()


def extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's fields with their types and report column names."""
    return describe_extract(read_table(spark, data_dir, "extract_lines"))


def news_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the extract with the news table on URL, export the result as CSV, and return it."""
    report = stored(
        reporting.build_report(*_read_report_inputs(spark, data_dir)), "report"
    )
    reporting.export_report(report, create_scratch_folder(spark, "report"))
    return report.select(*REPORT_COLUMNS)


def report_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to a warehouse table for dashboards and return that table."""
    report = reporting.build_core_report(*_read_report_inputs(spark, data_dir))
    return create_scratch_warehouse(spark).store(reporting.REPORT_NAME, report)


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the report."""
    return reporting.preview_report(*_read_report_inputs(spark, data_dir))


def report_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of both the extract and the news table, in long format."""
    table = _create_catalog_news_table(spark, data_dir)
    return reporting.preview_inputs(
        read_table(spark, data_dir, "extract_lines"), table.rows()
    )


def report_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a report with one row per article, including its source description."""
    source_directory = read_table(spark, data_dir, "source_directory")
    report = stored(
        reporting.build_article_report(
            *_read_report_inputs(spark, data_dir), source_directory
        ),
        "report",
    )
    export_csv(
        report, create_scratch_folder(spark, "report"), reporting.ARTICLE_REPORT_NAME
    )
    return report


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Load the stage over several runs and return the report, refreshed incrementally after each."""
    table = create_scratch_warehouse(spark).create_table()
    lines = read_table(spark, data_dir, "extract_lines")
    report = reporting.IncrementalReport(
        lines, table, create_scratch_folder(spark, "report")
    )
    input_dir = create_scratch_folder(spark, "arriving-files")
    for _ in replay_in_batches(
        read_table(spark, data_dir, "staged_files"), "modified_at", input_dir, runs
    ):
        _load_arrived_files(input_dir, table)
        report.refresh()
    return report.rows()


def feed_to_warehouse(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Publish, land and load polls incrementally over several runs, and return the news table."""
    flow = Flow.under(spark, create_scratch_folder(spark, "flow"))
    input_dir = create_scratch_folder(spark, "arriving-polls")
    for _ in replay_in_batches(
        read_table(spark, data_dir, "feed_responses"), "polled_at", input_dir, runs
    ):
        flow.run(stream_responses(spark, input_dir))
    return flow.table.rows()


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return the exported report, read back as strings."""
    work_dir = create_scratch_folder(spark, "flow")
    export_path = Flow.under(spark, work_dir).run_with_report(
        stream_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "extract_lines"),
        join_path(work_dir, "report"),
    )
    return read_export(spark, export_path).select(*REPORT_COLUMNS)


def stream_topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the topic concurrently, and return the news table."""
    flow = Flow.under(spark, create_scratch_folder(spark, "flow"))
    flow.follow(stream_table(spark, data_dir, "topic_messages"))
    return flow.table.rows()


def stream_topic_to_report(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Stream the topic into an existing table, export a report per load, and return the latest."""
    work_dir = create_scratch_folder(spark, "flow")
    flow = Flow.under(spark, work_dir)
    lines = read_table(spark, data_dir, "extract_lines")
    target = _create_catalog_news_table(spark, data_dir)
    refresh = reporting.make_report_refresher(
        lines, flow.table, join_path(work_dir, "report"), target=target
    )
    messages = read_table(spark, data_dir, "topic_messages")
    export_paths = []
    for _ in replay_in_batches(messages, "sent_at", flow.topic.location, runs):
        flow.follow(
            flow.topic.stream(spark), after_load=lambda: export_paths.append(refresh())
        )
    return read_export(spark, export_paths[-1]).select(*REPORT_COLUMNS)


def _create_catalog_news_table(spark: SparkSession, data_dir: str) -> CatalogTable:
    """Copy the dataset's news articles into a regular catalog table that jobs can append to."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.store("news", read_table(spark, data_dir, "news_articles"))
    return CatalogTable(spark, f"{warehouse.namespace}.news")


def _read_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "extract_lines"), read_table(
        spark, data_dir, "news_articles"
    )


def _bootstrap_news_table(warehouse: Warehouse, data_dir: str) -> LoadedTable:
    articles_path = table_path(warehouse.spark, data_dir, "news_articles")
    ledger = read_table(warehouse.spark, data_dir, "load_ledger")
    return loading.create_table_from_existing(
        warehouse, NEWS_TABLE, articles_path, ledger
    )


def _load_arrived_files(input_dir: str, table: LoadedTable) -> None:
    stage = ArchivedStage(
        stream_files(table.spark, input_dir, "parquet", STAGED_FILE_SCHEMA)
    )
    await_queries(loading.start_loading(stage, table))
