"""List and read the files of a directory tree on the executors.

Spark's built-in readers ignore names starting with `.` or `_`, skip empty files, and can only
select specific files through a path list on the driver. Here the listing is a DataFrame, so it can
be filtered and joined before any file is opened.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiredesk.operators.skew import get_shuffle_partitions
from wiredesk.sources import storage
from wiredesk.workers import open_file, resolve_file_system, ship_package

_FILE_ENTRY_SCHEMA = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
_COMMIT_LOG_DIR = "_spark_metadata"
_SINK_FILE_PATTERN = re.compile(
    r"part-\d+-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[.-]c\d+\."
)
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 256 << 10


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return `file_path`, `size_bytes` and `modified_at` for each file at or under a location.

    Paths are relative to the location's `get_root_folder`. In a streaming sink's output folder,
    files that match the sink's naming pattern are listed only once they have been committed.
    """
    root = get_root_folder(spark, location)
    start_path = storage.qualify_path(spark, location).removeprefix(root).lstrip("/")

    # A single task lists the top level. Its subfolders (null size) are then listed in parallel.
    def expand_entry(entry: dict) -> Iterable[dict]:
        is_folder = entry["size_bytes"] is None
        return _walk(root, entry["file_path"], deep=True) if is_folder else [entry]

    top_level_df = _flat_map_rows(
        spark.range(1, numPartitions=1),
        lambda _: _walk(root, start_path, deep=False),
        _FILE_ENTRY_SCHEMA,
    )
    return _flat_map_rows(
        top_level_df.repartition(get_shuffle_partitions(top_level_df), "file_path"),
        expand_entry,
        _FILE_ENTRY_SCHEMA,
    )


def get_root_folder(spark: SparkSession, location: str) -> str:
    """Return the qualified location, or its parent folder if the location is a file."""
    location = storage.qualify_path(spark, location)
    return location.rpartition("/")[0] if storage.is_file(spark, location) else location


def read_files(
    files_df: DataFrame,
    root: str,
    read_fn: Callable[[pa.NativeFile], Iterable[dict]],
    record_schema: str,
) -> DataFrame:
    """Open each `file_path` and emit a row per `read_fn` record, adding the `record_schema` columns."""

    def read_records(row: dict) -> Iterator[dict]:
        with open_file(storage.join_path(root, row["file_path"])) as file:
            yield from (row | record for record in read_fn(file))

    repartitioned_df = files_df.repartition(
        get_shuffle_partitions(files_df), "file_path"
    )
    return _flat_map_rows(
        repartitioned_df, read_records, f"{files_df.schema.toDDL()}, {record_schema}"
    )


def _flat_map_rows(
    df: DataFrame, map_fn: Callable[[dict], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Flat-map `map_fn` over the rows, emitting Arrow batches of bounded size."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for input_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            for output_row in map_fn(input_row):
                buffer.append(output_row)
                buffer_bytes += sum(map(sys.getsizeof, output_row.values()))
                if len(buffer) == _MAX_BATCH_ROWS or buffer_bytes > _MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _walk(root: str, start_path: str, deep: bool) -> Iterator[dict]:
    file_system, base_path = resolve_file_system(root)
    base_path = base_path.rstrip("/")
    stack = [
        file_system.get_file_info(storage.join_path(base_path, start_path).rstrip("/"))
    ]
    while stack:
        current = stack.pop()
        for entry in (
            [current]
            if current.is_file
            else _list_committed_entries(file_system, current.path)
        ):
            if deep and not entry.is_file:
                stack.append(entry)
            else:
                relative_path = entry.path[len(base_path) + 1 :]
                yield {
                    "file_path": relative_path,
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                }


def _list_committed_entries(
    file_system: fs.FileSystem, folder: str
) -> list[fs.FileInfo]:
    entries = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    if all(entry.base_name != _COMMIT_LOG_DIR for entry in entries):
        return entries
    committed_names = set(
        _read_committed_file_names(
            file_system, storage.join_path(folder, _COMMIT_LOG_DIR)
        )
    )
    return [
        entry
        for entry in entries
        if entry.base_name in committed_names
        or not (
            entry.base_name == _COMMIT_LOG_DIR
            or _SINK_FILE_PATTERN.match(entry.base_name)
        )
    ]


def _read_committed_file_names(
    file_system: fs.FileSystem, log_dir: str
) -> Iterator[str]:
    """Yield the file names in a sink commit log's latest compaction and all later batches."""
    names = (
        entry.base_name for entry in file_system.get_file_info(fs.FileSelector(log_dir))
    )
    batch_files = [name for name in names if re.fullmatch(r"\d+(\.compact)?", name)]
    for name in sorted(batch_files, key=lambda name: -int(name.partition(".")[0])):
        with file_system.open_input_stream(storage.join_path(log_dir, name)) as stream:
            _version, *lines = stream.read().splitlines()
        yield from (
            unquote(json.loads(line)["path"].rpartition("/")[2]) for line in lines
        )
        if name.endswith(".compact"):
            return
