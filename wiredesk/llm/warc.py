"""Splittable reader and writer for web archives (WARC 1.1, one gzip member per record).

Each task reads a byte range of a file. It scans for the gzip magic bytes, validates each candidate
by decoding it, and reads every record that starts within its range from the first valid member on.
This allows a large archive to be read in parallel without an index.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wiredesk.errors import SetupError
from wiredesk.llm.batches import prepare
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import (
    fits_broadcast,
    join_key_counts,
    get_shuffle_partitions,
)
from wiredesk.sources import storage
from wiredesk.workers import new_file, open_file

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 4
# A deflate stored block holds up to this many uncompressed bytes, which may be a nested archive.
_STORED_BLOCK_BYTES = 65_535
_SCAN_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BLANK_LINE = b"\r\n\r\n"

# Output columns that map directly to WARC header fields.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class DamagedArchiveError(ValueError):
    """Raised when bytes cannot be decoded as a gzip member containing one WARC record."""


class Record(NamedTuple):
    """A WARC record: its byte range, header fields keyed by lowercase name, and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder and return the count.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the smallest id is written
    as a response, and the rest as revisits that refer to it. Rows that share that id or have a null
    id are also written as responses. Null html is written as an empty payload, and a null url as
    `about:blank`. Empty input produces no files. Other columns are ignored.
    """
    spark = pages.sparkSession
    if storage.list_matching_names(spark, folder, "*"):
        raise SetupError(f"{folder} is not empty")
    prepare(spark)
    storage.make_folder(spark, folder)
    folder = storage.qualify_path(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        with new_file(
            folder, f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        ) as file:
            for batch in chain([first_batch], batches):
                file.write(
                    b"".join(
                        encode_page_member(**page, date=date)
                        for page in batch.to_pylist()
                    )
                )
                yield pa.record_batch({"records": [len(batch)]})

    counts_df = _with_originals(pages, revisit_bytes).mapInArrow(
        write_partition, "records LONG"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, location: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read all records from `.warc.gz` files at or under `location`, in splits of `split_bytes`.

    Columns: `file`, `offset`, `record_type`, `record_id`, `date`, `url`, `refers_to`,
    `payload_digest`, `http_head` (null unless the record holds an HTTP message) and `payload`.
    Corruption anywhere in a file fails the job, so records are never silently dropped.
    """
    prepare(spark)
    read_options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = (
        spark.read.format("binaryFile")
        .options(**read_options)
        .load(location)
        .where("length > 0")
    )
    split_starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = files.select("path", explode(split_starts).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as file:
                for record in ArchiveReader(file).records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(_record_to_row(split["path"], record))
                    buffered_bytes += len(record.block) + record.end - record.offset
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    repartitioned_df = splits.repartition(
        get_shuffle_partitions(splits), "path", "start"
    )
    return repartitioned_df.mapInArrow(read_splits, from_arrow_schema(_RECORDS))


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit record in the output of `read_archives`.

    The payload comes from a response with the same digest in any of the files. It is null if the
    revisit has no digest or no matching response. Other records and columns are unchanged.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    df = records.withColumn("payload", when(~is_revisit, col("payload")))
    df = stored(df.select("payload_digest", struct("*").alias("row")), "records")
    needs_lookup = (
        col("row.record_type").eqNullSafe("revisit") & col("payload_digest").isNotNull()
    )

    revisit_counts = (
        df.where(needs_lookup)
        .groupBy("payload_digest")
        .agg(count("*").alias("members"))
    )
    responses = df.where("row.record_type = 'response'").groupBy("payload_digest")
    payloads = responses.agg(F.max("row.payload").alias("payload"))
    payloads = stored(
        revisit_counts.join(payloads, "payload_digest", "left"), "payloads"
    )
    joined_df = join_key_counts(
        df.where(needs_lookup), payloads, "payload_digest", ["row.file", "row.offset"]
    )
    restored_df = joined_df.select(
        col("row").withField("payload", col("payload")).alias("row")
    )
    return df.where(~needs_lookup).select("row").union(restored_df).select("row.*")


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`, or return null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def encode_page_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Encode a page as a gzip member: a revisit record if `original` is set, else a response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:page:{original['page_id']}:{digest}>",
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record = (
        _encode_headers("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FORMAT)


class ArchiveReader:
    """Buffered reader for the WARC records in an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records whose gzip members start in the byte range `[start, end)`."""
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end
        # The next split skips this offset if it fails validation, so the error must be raised here.
        self._validate(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        for window_start in range(start, min(end, self._size), _SCAN_BYTES):
            window = self._read(
                window_start,
                min(_SCAN_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            for match in re.finditer(_GZIP_MAGIC, window):
                with suppress(DamagedArchiveError):
                    self._validate(window_start + match.start())
                    return window_start + match.start()
        return None

    def _validate(self, offset: int) -> None:
        """Validate records from `offset` to EOF, or far enough to rule out a nested archive."""
        validation_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < validation_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> Record:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        with suppress(zlib.error):
            while (
                not decompressor.eof
                and position < self._size
                and b"WARC/".startswith(content[:5])
            ):
                chunk = self._read(position, _INFLATE_BYTES)
                content += decompressor.decompress(chunk)
                position += len(chunk)
        header, _, body = bytes(content).partition(_BLANK_LINE)
        version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
        field_parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        length = fields.get("content-length", "")
        if decompressor.eof and version.startswith("WARC/") and length.isdecimal():
            block = body[: int(length)]
            trailer = body[int(length) :]
            if len(block) == int(length) and not trailer.strip():
                return Record(
                    offset, position - len(decompressor.unused_data), fields, block
                )
        raise DamagedArchiveError(f"no whole WARC record at offset {offset}")

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - num_bytes:
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + num_bytes
        ]


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page with its `payload` and, for revisits, the id and url of the `original`."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    eligible_df = pages.where(
        col("page_id").isNotNull() & (F.length("payload") >= revisit_bytes)
    )
    duplicates = eligible_df.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("members")
    )
    duplicates = stored(duplicates.where("members > 1"), "payloads")
    if fits_broadcast(duplicates):
        pages = pages.join(broadcast(duplicates), "content", "left")
    else:
        pages = join_key_counts(pages, duplicates, "content", ["page_id"], "left")
    original = when(col("page_id") > col("original.page_id"), col("original"))
    return pages.select("page_id", "url", "payload", original.alias("original"))


def _as_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_to_row(path: str, record: Record) -> dict:
    row = {column: record.fields.get(name) for column, name in _HEADER_COLUMNS.items()}
    row |= {"file": path, "offset": record.offset, "payload": record.block}
    if record.fields.get("content-type", "").startswith("application/http"):
        http_head, _, row["payload"] = record.block.partition(_BLANK_LINE)
        row["http_head"] = http_head.decode("latin-1")
    return row
