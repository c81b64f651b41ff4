"""CSV dialect and file streaming utilities shared by all file readers and writers."""

import re

from pyspark.sql import DataFrame, SparkSession

from wiredesk.sources import storage

# Escape quotes by doubling them instead of using Spark's default backslash. Multiline CSV files
# are not splittable, so cap their size to keep downstream read tasks bounded.
CSV_WRITE_OPTIONS = {"escape": '"', "lineSep": "\n", "maxRecordsPerFile": 500_000}
CSV_READ_OPTIONS = {
    "escape": '"',
    # With the default value, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
}

# Compresses titles and URLs to about half the size that Spark's default codec does.
PARQUET_CODEC = "zstd"

# By default Spark ignores files a week older than the latest one seen, which would drop late data.
_MAX_FILE_AGE = "36500d"

# Cap the micro-batch size so that a large backlog is committed incrementally.
BATCH_BYTES_SETTING = "spark.wiredesk.maxBytesPerBatch"
_BATCH_BYTES = 32 * 1024**3


def stream_files(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str | bool,
) -> DataFrame:
    """Stream from `location`, a folder or a single file, reading each file once, oldest first."""
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(maxFileAge=_MAX_FILE_AGE, **options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if storage.is_file(spark, location):
        # The file source rejects a single file path but accepts a glob matching only that file.
        location = re.sub(r"(.)\Z", r"[\1]", location)
    return reader.load(location)
