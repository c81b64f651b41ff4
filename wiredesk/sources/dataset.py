"""Readers for a dataset folder, which has one Parquet table, `NAME.parquet`, per pipeline step."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.schemas import DATASET_TABLES
from wiredesk.sources import storage
from wiredesk.sources.files import stream_files
from wiredesk.sources.stage import ArchivedStage

# Tables of raw JSON or CSV text, mapped to partitioning keys that distribute their rows evenly.
_RAW_TEXT_TABLES = {
    "feed_responses": ["poll_id"],
    "topic_messages": ["msg_partition", "msg_offset"],
    "staged_files": ["file_path"],
    "damaged_files": ["file_path"],
    "extract_lines": ["line_no"],
}
_SMALL_BYTES_PER_CORE = 12 * 1024 * 1024


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a dataset table, raising if it does not exist."""
    location = storage.join_path(data_dir, f"{name}.parquet")
    storage.require_exists(spark, location, f"table {name}")
    return location


def read_table(
    spark: SparkSession, data_dir: str, name: str, for_parsing: bool = True
) -> DataFrame:
    """Read a dataset table. Set `for_parsing=False` if its raw text will not be parsed."""
    location = table_path(spark, data_dir, name)
    df = spark.read.schema(DATASET_TABLES[name]).parquet(location)
    return _repartition_if_small(df, name, location) if for_parsing else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple dataset tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, for_parsing: bool = True
) -> DataFrame:
    """Read a dataset table as a stream, starting from its oldest file."""
    location = table_path(spark, data_dir, name)
    df = stream_files(spark, location, "parquet", DATASET_TABLES[name])
    return _repartition_if_small(df, name, location) if for_parsing else df


def read_stage(
    spark: SparkSession, data_dir: str, for_parsing: bool = True
) -> ArchivedStage:
    """Return a stage backed by the dataset's `staged_files` table."""
    return ArchivedStage(read_table(spark, data_dir, "staged_files", for_parsing))


def _repartition_if_small(df: DataFrame, name: str, location: str) -> DataFrame:
    """Repartition a raw text table across all cores if it is too small to be split on read.

    Raw text compresses well and is expensive to parse, so a few megabytes would keep one core busy
    while the rest sit idle. Larger tables have enough input splits and are not shuffled.
    """
    if name not in _RAW_TEXT_TABLES:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if storage.get_size_in_bytes(spark, location) > num_cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, *_RAW_TEXT_TABLES[name])
