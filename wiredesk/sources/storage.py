"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any location that Spark can read, with
the same credentials.
"""

import tempfile
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from wiredesk.errors import MissingInputError, SetupError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NOTE_FILE = "_note"


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_hadoop_class(spark, "fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def require_exists(spark: SparkSession, location: str, what: str) -> None:
    """Raise `MissingInputError` if an input location does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"{what} not found at {location}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at or under a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so every reader resolves it the same way."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(
        path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern)
    )
    return sorted(entry.getPath().getName() for entry in entries)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, location, text.encode())


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write a folder's commit marker. Creating one empty file is atomic even on object stores."""
    write_text(spark, join_path(folder, _COMMIT_MARKER), "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    return exists(spark, join_path(folder, _COMMIT_MARKER))


def commit_with_note(spark: SparkSession, folder: str, note: str) -> None:
    """Write a commit note to a folder, then mark the folder as committed."""
    write_text(spark, join_path(folder, _COMMIT_NOTE_FILE), note)
    mark_committed(spark, folder)


def read_commit_note(spark: SparkSession, folder: str) -> str | None:
    """Return the note written by `commit_with_note`, or None if the folder is uncommitted."""
    return (
        read_text(spark, join_path(folder, _COMMIT_NOTE_FILE))
        if is_committed(spark, folder)
        else None
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_part_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files from `source` to `target`, preserving the partition layout.

    Safe to retry after an interruption: the next call moves the remaining files.
    """
    file_system, _ = _resolve_hadoop_path(spark, target)
    for name in list_matching_names(spark, source, "*=*"):
        move_part_files(spark, join_path(source, name), join_path(target, name))
    for name in list_matching_names(spark, source, "part-*"):
        make_folder(spark, target)
        source_path, target_path = (
            _resolve_hadoop_path(spark, join_path(folder, name))[1]
            for folder in (source, target)
        )
        if not file_system.rename(source_path, target_path):
            raise OSError(f"{name} could not be moved from {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target` in a single operation, overwriting any existing file."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    _, source_path = _resolve_hadoop_path(spark, source)
    rename_enum = _get_hadoop_class(spark, "fs.Options").Rename
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context_class = _get_hadoop_class(spark, "fs.FileContext")
    file_context = file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(source_path, target_path, rename_options)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and scratch files.

    This is the cluster's `spark.checkpoint.dir`. It may be unset only in local mode, which falls
    back to a temporary folder that is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise SetupError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wiredesk-")
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    location = join_path(
        get_shared_folder(spark), f"wiredesk-{label}-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()
