"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpus import generate_text, with_conflicting_columns
from wiredesk.llm import warc

DATE = "2025-04-21T00:00:00Z"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id LONG, url STRING, html STRING", rows).repartition(3)
    )


def member(number: int) -> bytes:
    return warc.encode_page_member(
        number, "https://a.example/", generate_text(number, 30).encode(), None, DATE
    )


def read_offsets_across_splits(content: bytes, split_bytes: int) -> list[int]:
    return [
        record.offset
        for start in range(0, len(content), split_bytes)
        for record in warc.ArchiveReader(pa.BufferReader(content)).records(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 97, 1000, 10**6])
def test_splits_read_each_record_once_with_nested_archive_payload(split_bytes):
    nested_payload = b"\x1f\x8b\x08 not gzip " + member(7) + member(8)
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        nested_payload
    )
    members = [
        member(1),
        gzip.compress(header + nested_payload + b"\r\n\r\n", 0),
        member(2),
        member(3),
    ]
    assert member(7) in members[1]
    expected_offsets = list(accumulate(map(len, members[:-1]), initial=0))
    assert (
        read_offsets_across_splits(b"".join(members), split_bytes) == expected_offsets
    )


@pytest.mark.parametrize("split_bytes", [300, 10**6])
@pytest.mark.parametrize("place", [0, 600, 1000, -3])
def test_corrupt_archive_raises(split_bytes, place):
    # Deliberately corrupt the archive by inverting one byte.
    content = bytearray(b"".join(map(member, range(5))))
    content[place] ^= 0xFF
    with pytest.raises(warc.DamagedArchiveError):
        read_offsets_across_splits(bytes(content), split_bytes)


def test_serialized_record_format(spark, tmp_path):
    pages_df = make_pages_df(spark, [(5, "https://a.example/é x\r\n", "abc")])
    warc.write_archives(
        pages_df, str(tmp_path), captured_at=datetime(2025, 4, 21, tzinfo=UTC)
    )
    (file,) = tmp_path.iterdir()
    assert gzip.decompress(file.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:5:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5>",
        f"WARC-Date: {DATE}",
        "WARC-Target-URI: https://a.example/%C3%A9%20x%0D%0A",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 81",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 3",
        *["", "abc", "", ""],
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_round_trip_with_revisits(spark, many_tasks, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(warc, "fits_broadcast", lambda _: broadcast)
    long_text = generate_text(1, 200_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\x00"
    responses = [
        (1, None),
        (2, ""),
        (3, long_text),
        (-4, warc_like_text),
        (-4, warc_like_text),
        (None, warc_like_text),
    ]
    rows = [(page_id, None, html) for page_id, html in responses]
    rows += [
        (page_id, "https://b.example/", warc_like_text) for page_id in range(10, 400)
    ]
    output_dir = str(tmp_path / "with space")
    assert warc.write_archives(
        make_pages_df(spark, rows), output_dir, revisit_bytes=1
    ) == len(rows)
    records_df = warc.read_archives(spark, output_dir, split_bytes=20_000).select(
        warc.page_id_of("record_id"),
        "record_type",
        warc.page_id_of("refers_to"),
        "payload",
    )
    assert to_multiset(records_df) == to_multiset(
        [
            (page_id, "response", None, (html or "").encode())
            for page_id, html in responses
        ]
        + [(page_id, "revisit", -4, b"") for page_id in range(10, 400)]
    )


def test_restores_revisit_payloads(spark, many_tasks, tmp_path):
    texts = [
        None,
        "",
        generate_text(1, 50_000),
        generate_text(1, 50_000),
        "alone",
        *["é\x00 shared"] * 600,
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(texts)]
    rows += [rows[5], (None, None, texts[5])]
    warc.write_archives(make_pages_df(spark, rows), str(tmp_path))
    records_df = warc.read_archives(spark, str(tmp_path))
    restored_df = warc.restore_payloads(records_df)
    assert restored_df.dtypes == records_df.dtypes
    assert to_multiset(
        restored_df.select(warc.page_id_of("record_id"), "payload")
    ) == to_multiset((page_id, (html or "").encode()) for page_id, _, html in rows)


def test_unmatched_revisit_has_null_payload(spark):
    non_revisit_rows = [
        ("request", "x", b"a"),
        (None, None, b"b"),
        ("response", None, b"c"),
    ]
    rows = [*non_revisit_rows, ("revisit", "x", b""), ("revisit", None, b"")]
    records_df = make_df(
        spark, "record_type STRING, payload_digest STRING, payload BINARY", rows
    )
    extended_df = records_df.withColumns(
        dict.fromkeys(["file", "offset", "row", "members"], lit(0))
    )
    restored_df = warc.restore_payloads(extended_df)
    assert restored_df.columns == extended_df.columns
    assert to_multiset(restored_df.select(records_df.columns)) == to_multiset(
        [*non_revisit_rows, ("revisit", "x", None), ("revisit", None, None)]
    )


def test_empty_table(spark, tmp_path):
    assert warc.write_archives(make_pages_df(spark, []), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
    assert (
        warc.restore_payloads(warc.read_archives(spark, str(tmp_path))).collect() == []
    )
