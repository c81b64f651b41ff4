"""Landing job that streams topic messages to a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiredesk.operators.messages import decode_messages
from wiredesk.schemas import ARTICLE_COLUMNS, ARTICLE_KEYS, ARTICLE_TEXT_SCHEMA
from wiredesk.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from wiredesk.streaming.running import start


def start_landing(
    messages: DataFrame, stage_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Append one CSV record per message to `stage_path`, exactly once across restarts.

    A malformed message is written as four empty fields. Values are trimmed and each file has a
    header. Quotes are escaped by doubling, because the loader would misread Spark's default
    backslash escapes.
    """
    articles = decode_messages(messages).select(*ARTICLE_COLUMNS).toDF(*ARTICLE_KEYS)
    writer = articles.writeStream.format("csv").options(
        path=stage_path, header=True, **CSV_WRITE_OPTIONS
    )
    return start(writer, checkpoint_path, every)


def read_landed(spark: SparkSession, stage_path: str) -> DataFrame:
    """Read committed landing records as strings, skipping headers. Empty values become null."""
    return (
        spark.read.schema(ARTICLE_TEXT_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(stage_path, header=True)
    )
