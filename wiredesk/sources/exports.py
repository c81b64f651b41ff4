"""CSV exports for dashboards and spreadsheets."""

import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wiredesk.errors import BadInputError
from wiredesk.sources import storage
from wiredesk.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from wiredesk.sources.folders import list_files
from wiredesk.workers import new_file, open_file

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FOLDER_KEY = "export_name"
_WRITER_OPTIONS = CSV_WRITE_OPTIONS | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame,
    folder: str,
    name: str,
    single_file: bool = False,
    time_format: str = TIME_FORMAT,
) -> str:
    """Export `df` under a fixed name in `folder`, and return the export's location.

    Values are written unchanged, with doubled quotes, a header and no index column. Nulls and empty
    strings both become empty fields. The previous export is replaced only after all rows are
    written, so it survives a failed job. The export is a folder of part files written in parallel.
    With `single_file`, one task concatenates them into `NAME.csv`, in time linear in their size.
    """
    options = _WRITER_OPTIONS | {
        "timestampNTZFormat": time_format,
        "timestampFormat": time_format,
    }
    if single_file:
        return _export_file(df, folder, f"{name}.csv", options)
    return _export_folder(df, folder, name, options)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read an export with all columns as strings. Empty fields become null."""
    storage.require_exists(spark, location, "export")
    return spark.read.options(**CSV_READ_OPTIONS).csv(location, header=True)


def _export_folder(df: DataFrame, folder: str, name: str, options: dict) -> str:
    if _FOLDER_KEY in map(str.lower, df.columns):
        raise BadInputError(
            f"a column named {_FOLDER_KEY} can only be exported as a single file"
        )
    # A static overwrite clears the folder before the job starts. Dynamic partition overwrite
    # stages the files and swaps them in when the job commits.
    location = storage.join_path(folder, f"{_FOLDER_KEY}={name}")
    marker_path = storage.join_path(location, "_OUTGOING")
    storage.write_text(df.sparkSession, marker_path, "")
    writer = df.withColumn(_FOLDER_KEY, lit(name)).write.partitionBy(_FOLDER_KEY)
    writer = writer.options(partitionOverwriteMode="dynamic", **options)
    writer.csv(folder, "overwrite", header=True)
    if storage.exists(df.sparkSession, marker_path):
        # The marker still exists, so the input was empty and the partition was not overwritten.
        df.limit(0).write.options(**options).csv(location, "overwrite", header=True)
    return location


def _export_file(df: DataFrame, folder: str, name: str, options: dict) -> str:
    spark = df.sparkSession
    scratch_dir = storage.create_scratch_folder(spark, "export")
    df.limit(0).write.options(**options).csv(
        storage.join_path(scratch_dir, "1-header"), header=True
    )
    df.write.options(**options).csv(storage.join_path(scratch_dir, "2-body"))
    storage.make_folder(spark, folder)
    target_dir = storage.qualify_path(spark, folder)
    temp_name = f"_{name}.{uuid.uuid4().hex}"

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(target_dir, temp_name) as output:
            for batch in batches:
                for path in batch["file_path"].to_pylist():
                    with open_file(storage.join_path(scratch_dir, path)) as part:
                        shutil.copyfileobj(part, output)
                yield batch

    parts = list_files(spark, scratch_dir).where(
        col("file_path").rlike(r"\A[^/]+/part-")
    )
    sorted_parts = (
        parts.select("file_path").repartition(1).sortWithinPartitions("file_path")
    )
    sorted_parts.mapInArrow(concatenate, sorted_parts.schema).write.format("noop").mode(
        "append"
    ).save()
    location = storage.join_path(folder, name)
    storage.replace_file(spark, storage.join_path(folder, temp_name), location)
    return location
