"""Read and write token ids as length-delimited binary records, with a random-access index.

Records use TFRecord framing. All numbers are little-endian.

    length u64 | masked CRC-32C of the length u32 | payload | masked CRC-32C of the payload u32
    payload:  doc_id i64 | has_id u8 | bytes per token u8 | tokens

A folder contains `tokens-N.records` files, sorted by `doc_id` within and across files, and a
Parquet `index` table with each record's `doc_id`, `file`, `offset`, `size`, `n_tokens` and
`tokens_before` (its token offset within the file). The index is committed last, so its presence
marks the folder as complete.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, xxhash64

from wiredesk.errors import SetupError
from wiredesk.llm import token_ids
from wiredesk.llm.batches import prepare, iter_text_slices
from wiredesk.llm.crc32c import compute_masked_checksums
from wiredesk.llm.ragged import bounded_slices, lengths_to_offsets
from wiredesk.llm.token_ids import ID_TYPE
from wiredesk.operators.skew import get_shuffle_partitions
from wiredesk.sources import storage
from wiredesk.workers import new_file, open_file

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_HEADER = struct.Struct("<q?B")
_INDEX_SCHEMA = "doc_id LONG, file STRING, offset LONG, size LONG, n_tokens LONG, tokens_before LONG"
_READ_BYTES = 4 << 20


class DamagedRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Write one record per row to a new folder: the token ids of the full text, then `end_id`.

    Null text is treated as empty. Null ids sort first, and rows with the same id are ordered by a
    hash of their text. Empty input produces an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    if storage.list_matching_names(spark, folder, "*"):
        raise SetupError(f"{folder} is not empty")
    prepare(spark)
    storage.make_folder(spark, folder)
    folder = storage.qualify_path(spark, folder)
    encode = token_ids.make_document_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.records"
        tokens_written = 0
        with new_file(folder, file_name) as file:
            for batch, texts in iter_text_slices(chain([first_batch], batches)):
                ids = encode(texts)
                records = _frame_payloads(
                    list(map(_encode_payload, batch["doc_id"].to_pylist(), ids.rows()))
                )
                sizes = np.array([len(record) for record in records])
                index_entries = {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": file.tell() + lengths_to_offsets(sizes)[:-1],
                    "size": sizes,
                    "n_tokens": ids.lengths,
                    "tokens_before": tokens_written + ids.offsets[:-1],
                }
                file.write(b"".join(records))
                tokens_written += len(ids.values)
                yield pa.record_batch(index_entries)

    sort_keys = ["doc_id", xxhash64("text")]
    typed_docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sorted_docs = typed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        storage.join_path(folder, "index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations in `folder`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(storage.join_path(folder, "index"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `doc_id`, `start` (global token offset in the folder) and `token_ids`.

    The index is only used to plan input splits. Tasks parse the framing and verify the checksums.
    """
    prepare(spark)
    folder = storage.qualify_path(spark, folder)
    index = read_index(spark, folder)
    preceding_tokens = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    splits = index.groupBy("file", floor(col("offset") / _READ_BYTES)).agg(
        F.min("offset").alias("offset"),
        F.sum("size").alias("size"),
        F.min("tokens_before").alias("tokens_before"),
    )
    splits = splits.join(
        file_totals.select("file", preceding_tokens.alias("earlier")), "file"
    ).select(
        "file", "offset", "size", (col("earlier") + col("tokens_before")).alias("start")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(storage.join_path(folder, split["file"])) as file:
                doc_ids, ids = _decode_documents(
                    _read_exactly(file, split["offset"], split["size"])
                )
            token_offsets = lengths_to_offsets(
                [len(id_bytes) // ID_TYPE.itemsize for id_bytes in ids]
            )[:-1]
            start = split["start"] + token_offsets
            yield pa.record_batch({"doc_id": doc_ids, "start": start, "token_ids": ids})

    partitioned_splits = splits.repartition(
        get_shuffle_partitions(splits), "file", "offset"
    )
    return partitioned_splits.mapInArrow(
        read_splits, "doc_id LONG, start LONG, token_ids BINARY"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read each record's `doc_id` and `token_ids` in a random order determined by `seed`.

    Only the index is shuffled. Each record is then read at its offset.
    """
    prepare(spark)
    folder = storage.qualify_path(spark, folder)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in bounded_slices(batch["size"].to_numpy(), _READ_BYTES):
                locations = batch[batch_slice].to_pandas()
                records = [b""] * len(locations)
                for file_name, file_entries in locations.groupby("file"):
                    with open_file(storage.join_path(folder, file_name)) as file:
                        for row, _, offset, size in file_entries.sort_values(
                            "offset"
                        ).itertuples():
                            records[row] = _read_exactly(file, offset, size)
                doc_ids, ids = _decode_documents(b"".join(records))
                yield pa.record_batch({"doc_id": doc_ids, "token_ids": ids})

    index = read_index(spark, folder).select("file", "offset", "size")
    shuffled_index = index.orderBy(
        xxhash64(lit(seed), "file", "offset"), "file", "offset"
    )
    return shuffled_index.mapInArrow(fetch_records, "doc_id LONG, token_ids BINARY")


def _encode_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_token = 2 if ids.max() < 1 << 16 else 4
    header = _DOCUMENT_HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_token)
    return header + ids.astype(f"<u{bytes_per_token}").tobytes()


def _frame_payloads(payloads: list[bytes]) -> list[bytes]:
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    length_crcs, payload_crcs = (
        map(_CHECKSUM.pack, compute_masked_checksums(parts))
        for parts in (lengths, payloads)
    )
    return [
        b"".join(parts) for parts in zip(lengths, length_crcs, payloads, payload_crcs)
    ]


def _read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset + size > file.size():
        raise DamagedRecordError("a file is shorter than its index says")
    return file.read_at(size, offset)


def _parse_payloads(content: bytes) -> list[bytes]:
    """Parse consecutive records, verify their checksums and return their payloads."""
    parts, checksums, offset = [], [], 0
    try:
        while offset < len(content):
            for size in (_LENGTH.size, *_LENGTH.unpack_from(content, offset)):
                checksums += _CHECKSUM.unpack_from(content, offset + size)
                parts.append(content[offset : offset + size])
                offset += size + _CHECKSUM.size
    except (struct.error, OverflowError) as error:
        raise DamagedRecordError("a record's length is wrong") from error
    if checksums != compute_masked_checksums(parts):
        raise DamagedRecordError("a record does not match its checksum")
    return parts[1::2]


def _decode_documents(content: bytes) -> tuple[pa.Array, list[bytes]]:
    doc_ids, ids = [], []
    for payload in _parse_payloads(content):
        doc_id, has_id, bytes_per_token = _DOCUMENT_HEADER.unpack_from(payload)
        doc_ids.append(doc_id if has_id else None)
        stored_ids = np.frombuffer(
            payload, f"<u{bytes_per_token}", offset=_DOCUMENT_HEADER.size
        )
        ids.append(stored_ids.astype(ID_TYPE).tobytes())
    return pa.array(doc_ids, pa.int64()), ids
