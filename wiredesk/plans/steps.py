"""Individual steps of the main pipeline, run against a dataset folder.

Each returns one step's output, to help debug where an article was modified or dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    explode,
    octet_length,
    posexplode,
    size,
    to_json,
)

from wiredesk.functions.csv_text import split_csv_fields, field_value
from wiredesk.functions.json_text import decode_utf8
from wiredesk.functions.values import NULL_TOKENS, lenient_integer
from wiredesk.operators import merge, polls, records
from wiredesk.operators.messages import decode_messages, parse_messages
from wiredesk.plans import loading, reporting
from wiredesk.plans.ingest import build_article_messages, publish_polls
from wiredesk.schemas import ARTICLE_COLUMNS, ARTICLE_KEYS
from wiredesk.sources.backfill import replay_in_batches
from wiredesk.sources.dataset import (
    read_stage,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from wiredesk.sources.exports import read_export
from wiredesk.sources.extract import parse_extract
from wiredesk.sources.stage import CSV_PATTERN, FolderStage, matches
from wiredesk.sources.storage import join_path, create_scratch_folder
from wiredesk.sources.topic import FolderTopic
from wiredesk.sources.warehouse import NEWS_TABLE, WIDE_TABLE, create_scratch_warehouse
from wiredesk.streaming.landing import read_landed, start_landing
from wiredesk.streaming.running import await_queries, start

_MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def parse_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll with its validation error or, if valid, its article count."""
    validated = polls.validate_polls(read_table(spark, data_dir, "feed_responses"))
    return validated.withColumn("articles", array_size("articles"))


def unnest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article from successful polls as a nested JSON string."""
    unnested = polls.unnest_articles(
        polls.get_successful_polls(read_table(spark, data_dir, "feed_responses"))
    )
    return unnested.select("poll_id", "list_rank", to_json("article").alias("article"))


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four fields of each article from successful polls."""
    articles = polls.polled_articles(read_table(spark, data_dir, "feed_responses"))
    return articles.select("poll_id", "list_rank", *ARTICLE_COLUMNS)


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized message text for each polled article."""
    messages = build_article_messages(
        polls.validate_polls(read_table(spark, data_dir, "feed_responses"))
    )
    return messages.withColumn("message_text", decode_utf8(col("msg_value"))).drop(
        "msg_value"
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polls to a new topic, and return the text of its messages."""
    scratch_dir = create_scratch_folder(spark, "publishing")
    topic = FolderTopic(join_path(scratch_dir, "topic"))
    publish_polls(stream_table(spark, data_dir, "feed_responses"), topic, scratch_dir)
    return _decode_message_text(topic.read(spark))


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset, timestamp and size of each message on the topic."""
    messages = FolderTopic(table_path(spark, data_dir, "topic_messages")).read(spark)
    return messages.select(
        *_MESSAGE_POSITION_COLUMNS,
        "sent_at",
        octet_length("msg_value").alias("value_bytes")
    )


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each message, or null if it is not valid UTF-8."""
    return _decode_message_text(read_table(spark, data_dir, "topic_messages"))


def parse_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each message is a JSON object, and its count of non-null article fields."""
    article = col("article")
    non_null_count = size(array_compact(array(*(article[key] for key in ARTICLE_KEYS))))
    parsed = parse_messages(read_table(spark, data_dir, "topic_messages"))
    return parsed.select(
        *_MESSAGE_POSITION_COLUMNS,
        article.isNotNull().alias("is_object"),
        non_null_count.alias("filled_fields")
    )


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four article fields of each message before landing."""
    return decode_messages(read_table(spark, data_dir, "topic_messages")).select(
        *ARTICLE_COLUMNS
    )


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the beginning into a new topic, and return the copied message text."""
    scratch_dir = create_scratch_folder(spark, "replay")
    source = FolderTopic(table_path(spark, data_dir, "topic_messages"))
    target = FolderTopic(join_path(scratch_dir, "topic"))
    await_queries(
        start(target.sink(source.stream(spark)), join_path(scratch_dir, "checkpoint"))
    )
    return _decode_message_text(target.read(spark))


def stream_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to staged CSV files, and return the records as the loader reads them."""
    scratch_dir = create_scratch_folder(spark, "landing")
    stage = FolderStage(spark, join_path(scratch_dir, "stage"), skip_header=True)
    await_queries(
        start_landing(
            stream_table(spark, data_dir, "topic_messages"),
            stage.location,
            join_path(scratch_dir, "checkpoint"),
        )
    )
    return stage.scan().where("is_record").select(*ARTICLE_COLUMNS)


def stream_resume(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Land the topic in several runs that resume from one checkpoint, and return the records."""
    scratch_dir = create_scratch_folder(spark, "landing")
    topic = FolderTopic(join_path(scratch_dir, "topic"))
    stage = join_path(scratch_dir, "stage")
    for _ in replay_in_batches(
        read_table(spark, data_dir, "topic_messages"), "sent_at", topic.location, runs
    ):
        await_queries(
            start_landing(
                topic.stream(spark), stage, join_path(scratch_dir, "checkpoint")
            )
        )
    return read_landed(spark, stage)


def stage_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staged files and those that match the load pattern."""
    files = read_stage(spark, data_dir, for_parsing=False).listing()
    return files.agg(
        count("*").alias("files_staged"),
        count_if("matches_pattern").alias("files_matching"),
    )


def stage_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files that match the load pattern."""
    files = read_stage(spark, data_dir, for_parsing=False).listing()
    return files.where("matches_pattern").select("file_path", "size_bytes")


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged records without exactly four fields, padded or truncated as in a load."""
    counted = _read_raw_records(spark, data_dir).withColumn(
        "fields", size(split_csv_fields(col("record")))
    )
    ragged = records.split_fields(counted.where(col("fields") != len(ARTICLE_COLUMNS)))
    return ragged.select("file_path", "fields", *ARTICLE_COLUMNS)


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of staged fields with leading or trailing whitespace."""
    return _read_raw_fields(spark, data_dir).where(col("raw").rlike(r"\A[ \t]|[ \t]\z"))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each null token by field position in the staged records."""
    tokens = _read_raw_fields(spark, data_dir).where(col("value").isin(*NULL_TOKENS))
    return tokens.groupBy("field_no", col("value").alias("token")).agg(
        count("*").alias("fields")
    )


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct staged timestamp string with its parsed value, or null if invalid."""
    validated = records.validate_records(read_stage(spark, data_dir).scan()).dropna(
        subset="publishedat"
    )
    return validated.groupBy("publishedat", "published_time").agg(
        count("*").alias("records")
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the files, rows and errors in a full load."""
    validated = records.validate_records(read_stage(spark, data_dir).scan())
    return records.sum_file_results(records.summarize_by_file(validated))


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw counter from past load results with its parsed integer value."""
    results = read_table(spark, data_dir, "load_results")
    counters = results.select(
        "load_id", explode(F.slice("result_fields", 2, 2)).alias("counter")
    )
    return counters.withColumn("value", lenient_integer(col("counter")))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the news rows into a warehouse, and read the table by name."""
    warehouse = create_scratch_warehouse(spark)
    loading.create_table_from_existing(
        warehouse, NEWS_TABLE, table_path(spark, data_dir, "news_articles")
    )
    return warehouse.read(NEWS_TABLE)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the news table, clearing its rows and ledger, then load the pending files."""
    warehouse = create_scratch_warehouse(spark)
    ledger = read_table(spark, data_dir, "load_ledger")
    loading.create_table_from_existing(
        warehouse, NEWS_TABLE, table_path(spark, data_dir, "news_articles"), ledger
    )
    loading.load_pending(
        read_stage(spark, data_dir), warehouse.replace_table(NEWS_TABLE)
    )
    return warehouse.read(NEWS_TABLE)


def bulk_load_wide(
    spark: SparkSession, data_dir: str, use_defaults: bool = False
) -> DataFrame:
    """Load the four-field files into the six-column table, padding the other columns with null."""
    table = create_scratch_warehouse(spark).create_table(WIDE_TABLE)
    loading.load_records(
        read_stage(spark, data_dir).scan(), table, use_defaults=use_defaults
    )
    return table.rows()


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide table with column defaults, and flag rows that got the default timestamp."""
    df = bulk_load_wide(spark, data_dir, use_defaults=True)
    return df.select(
        *ARTICLE_COLUMNS, col("report_generated_at").isNotNull().alias("is_stamped")
    )


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with all column names lowercased."""
    return merge.lowercase_columns(
        parse_extract(read_table(spark, data_dir, "extract_lines"))
    )


def merge_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with all columns, suffixing shared names and never matching null URLs."""
    lines, articles = read_tables(spark, data_dir, "extract_lines", "news_articles")
    return reporting.build_report(lines, articles, null_urls_match=False)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report, and read all its columns back from the exported files."""
    report = reporting.build_report(
        *read_tables(spark, data_dir, "extract_lines", "news_articles")
    )
    return read_export(
        spark, reporting.export_report(report, create_scratch_folder(spark, "report"))
    )


def _decode_message_text(messages: DataFrame) -> DataFrame:
    return messages.select(
        *_MESSAGE_POSITION_COLUMNS,
        "sent_at",
        decode_utf8(col("msg_value")).alias("message_text")
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "staged_files").where(matches(CSV_PATTERN))
    return records.split_raw_records(files).where("is_record")


def _read_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = posexplode(split_csv_fields(col("record"))).alias("place", "raw")
    return (
        _read_raw_records(spark, data_dir)
        .select("file_path", fields)
        .select(
            "file_path",
            (col("place") + 1).alias("field_no"),
            "raw",
            field_value(col("raw")).alias("value"),
        )
    )
