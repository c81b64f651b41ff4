"""Helpers for distributing this package to executors and accessing shared files from tasks."""

import io
import re
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wiredesk.sources import storage

_PACKAGE = Path(__file__).parent
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext.

    Skipped if the package was loaded from an archive, which Spark already distributes.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    archive_name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    archive_path = storage.join_path(
        storage.create_scratch_folder(spark, "code"), archive_name
    )
    storage.write_bytes(spark, archive_path, zip_buffer.getvalue())
    sc.addPyFile(archive_path)
    _contexts_with_package.add(sc)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads. The URI must include a scheme."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so a failed task never publishes a partial file."""
    file_system, path = resolve_file_system(folder)
    temp_path = storage.join_path(path, f"_draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, storage.join_path(path, name))


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI. The URI must include a scheme."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
