"""A typed archive of the stage, partitioned by publication date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from wiredesk.operators.records import get_loadable_records
from wiredesk.schemas import ARTICLE_SCHEMA
from wiredesk.sources import storage
from wiredesk.sources.stage import Stage

_ARCHIVE_SCHEMA = f"file_path STRING, {ARTICLE_SCHEMA}, published_day DATE"
_FOLDER = "by_day"


def compact_stage(stage: Stage, location: str) -> None:
    """Write valid staged records as Parquet partitioned by day, overwriting any existing archive.

    The rebalance hint writes each small partition as one file and splits large ones across tasks.
    """
    records = get_loadable_records(stage.scan())
    rebalanced = records.withColumn("published_day", to_date("publishedat")).hint(
        "rebalance", "published_day"
    )
    writer = rebalanced.write.partitionBy("published_day").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(storage.join_path(location, _FOLDER), mode="overwrite")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the archived records. Filtering on `published_day` enables partition pruning."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(
        storage.join_path(location, _FOLDER)
    )


def summarize_archive_by_day(archive: DataFrame) -> DataFrame:
    """Return record, input file and URL counts and the time range per day, including a null day."""
    return archive.groupBy("published_day").agg(
        count("*").alias("records"),
        count_distinct("file_path").alias("input_files"),
        count_distinct("url").alias("articles"),
        F.min("publishedat").alias("first_published"),
        F.max("publishedat").alias("last_published"),
    )
