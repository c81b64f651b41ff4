"""Staged CSV files awaiting load, stored in a folder or archived as table rows.

Both stage types use the same parser. Fields are comma-delimited and may be double-quoted, with
embedded quotes escaped by doubling. Padding around fields is trimmed, backslashes are literal, and
blank lines are skipped. Fields are mapped by position, and a field count mismatch is not an error.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length

from wiredesk.errors import MissingInputError
from wiredesk.functions.csv_text import CHUNK_BYTES, iter_csv_chunks
from wiredesk.operators.records import split_raw_records, split_fields
from wiredesk.operators.reuse import stored
from wiredesk.sources import storage
from wiredesk.sources.folders import list_files, read_files, get_root_folder

# A file is loaded only if its stage-relative path fully matches this pattern.
CSV_PATTERN = r".*\.csv"


def matches(pattern: str) -> Column:
    """Return a predicate that is true when `file_path` fully matches the regular expression."""
    return col("file_path").rlike(rf"(?s)\A(?:{pattern})\z")


@dataclass(frozen=True)
class ArchivedStage:
    """A stage that stores each file as a row of `file_path`, `modified_at` and `file_text`.

    `files` may be a table or a stream. Millions of small files are far cheaper to scan this way.
    """

    files: DataFrame
    pattern: str = CSV_PATTERN
    skip_header: bool = False

    def listing(self) -> DataFrame:
        """List every file with its size, MD5 digest, modification time and pattern match flag."""
        return self.files.select(
            "file_path",
            octet_length("file_text").cast("long").alias("size_bytes"),
            md5("file_text").alias("content_md5"),
            "modified_at",
            matches(self.pattern).alias("matches_pattern"),
        )

    def paths(self) -> DataFrame:
        """Return the `file_path` of every file."""
        return self.files.select("file_path")

    def snapshot(self) -> "ArchivedStage":
        """Return this stage unchanged, as it serves as its own snapshot for repeated reads."""
        return self

    def scan(self, skipped: DataFrame | None = None) -> DataFrame:
        """Parse records from files that match the pattern, excluding any `file_path` in `skipped`."""
        pending_df = filter_pending_files(self.files, self.pattern, skipped)
        return split_fields(split_raw_records(pending_df, self.skip_header))


@dataclass(frozen=True)
class FolderStage:
    """A stage backed by a directory tree, including all files regardless of name or writer.

    Only uncommitted streaming sink files are excluded. Large files are parsed in chunks of about
    `piece_bytes`.
    """

    spark: SparkSession
    location: str
    pattern: str = CSV_PATTERN
    skip_header: bool = False
    piece_bytes: int = CHUNK_BYTES
    listed: DataFrame | None = None

    def listing(self) -> DataFrame:
        """List every file with its size, MD5 digest, modification time and pattern match flag."""
        files_df = read_files(
            self._files(), self._root(), _compute_md5, "content_md5 STRING"
        )
        matches_pattern = matches(self.pattern).alias("matches_pattern")
        return files_df.select(
            "file_path", "size_bytes", "content_md5", "modified_at", matches_pattern
        )

    def paths(self) -> DataFrame:
        """Return the `file_path` of every file without opening it."""
        return self._files().select("file_path")

    def snapshot(self) -> "FolderStage":
        """Return a copy with the file listing materialized once, for consistent repeated reads."""
        return replace(self, listed=stored(self._files(), "listing"))

    def scan(self, skipped: DataFrame | None = None) -> DataFrame:
        """Parse records from files that match the pattern, excluding any `file_path` in `skipped`.

        Only paths are joined and shuffled, and only the remaining files are opened.
        """
        chunk_bytes = self.piece_bytes

        def read_chunks(file: pa.NativeFile) -> Iterator[dict]:
            for index, chunk in enumerate(iter_csv_chunks(file, chunk_bytes)):
                text = chunk.decode("utf-8" if index else "utf-8-sig", errors="replace")
                yield {"file_text": text, "continues": index > 0}

        pending_df = filter_pending_files(self.paths(), self.pattern, skipped)
        chunks_df = read_files(
            pending_df, self._root(), read_chunks, "file_text STRING, continues BOOLEAN"
        )
        return split_fields(split_raw_records(chunks_df, self.skip_header))

    def _files(self) -> DataFrame:
        storage.require_exists(self.spark, self.location, "stage")
        return (
            list_files(self.spark, self.location)
            if self.listed is None
            else self.listed
        )

    def _root(self) -> str:
        return get_root_folder(self.spark, self.location)


Stage = ArchivedStage | FolderStage


def filter_pending_files(
    files_df: DataFrame, pattern: str, skipped: DataFrame | None
) -> DataFrame:
    """Return the files that match the pattern, excluding any `file_path` in `skipped`."""
    matched_df = files_df.where(matches(pattern))
    return (
        matched_df if skipped is None else matched_df.join(skipped, "file_path", "anti")
    )


def count_staged_files(stage: Stage) -> int:
    """Count all staged files, ignoring the pattern. Raise `MissingInputError` if there are none."""
    count = stage.paths().count()
    if count == 0:
        raise MissingInputError("the stage holds no file")
    return count


def _compute_md5(file: pa.NativeFile) -> Iterator[dict]:
    yield {"content_md5": hashlib.file_digest(file, "md5").hexdigest()}
