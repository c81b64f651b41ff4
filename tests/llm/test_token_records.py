import struct
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import to_multiset
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from wiredesk.errors import SetupError
from wiredesk.llm import crc32c
from wiredesk.llm.token_records import (
    read_index,
    read_records,
    read_shuffled,
    write_records,
)


def bitwise_crc32c(content: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in content:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ 0x82F63B78 * (register & 1)
    return register ^ 0xFFFFFFFF


def masked_crc32c(content: bytes) -> bytes:
    crc = bitwise_crc32c(content)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            lambda chunk, repeats: chunk * repeats, st.binary(), st.integers(0, 200)
        )
    )
)
def test_checksums_match_bitwise_reference(records):
    checksums = crc32c.compute_checksums([b"123456789", *records]).tolist()
    assert checksums == [0xE3069283, *map(bitwise_crc32c, records)]


def test_record_binary_layout(spark, tmp_path, vocabulary):
    write_records(
        make_documents_df(spark, [(7, "Hello world")]),
        str(tmp_path),
        vocabulary,
        end_id=2,
    )
    payload = struct.pack("<q?B3H", 7, True, 2, 15496, 995, 2)
    length = struct.pack("<Q", len(payload))
    (file,) = tmp_path.glob("*.records")
    assert file.read_bytes() == length + masked_crc32c(
        length
    ) + payload + masked_crc32c(payload)
    assert to_multiset(read_index(spark, str(tmp_path))) == to_multiset(
        [(7, file.name, 0, 32, 3, 0)]
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip(spark, many_tasks, tmp_path, vocabulary, library_ids, end_id):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 9)) for doc_id in range(-60, 0)),
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    token_ids = [np.array([*library_ids(text), end_id], "<u4") for _, text in rows]
    output_dir = str(tmp_path / "with space")
    write_records(make_documents_df(spark, rows), output_dir, vocabulary, end_id)
    assert read_index(spark, output_dir).select("file").distinct().count() > 1

    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, ids.tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert to_multiset(read_records(spark, output_dir)) == to_multiset(expected)
    shuffled, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows
    assert to_multiset(shuffled) == to_multiset(
        (doc_id, content) for doc_id, _, content in expected
    )


@pytest.mark.parametrize("place", [0, 7, 9, 23, -1])
def test_corrupt_record_raises(spark, tmp_path, vocabulary, place):
    write_records(
        make_documents_df(spark, [(7, "Hello world")]),
        str(tmp_path),
        vocabulary,
        end_id=2,
    )
    (file,) = tmp_path.glob("*.records")
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray(file.read_bytes())
    content[place] ^= 0x80
    file.write_bytes(content)
    with pytest.raises(Exception, match="DamagedRecordError"):
        read_records(spark, str(tmp_path)).collect()


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path, vocabulary):
    write_records(make_documents_df(spark, []), str(tmp_path), vocabulary, end_id=2)
    assert read_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(SetupError):
        write_records(make_documents_df(spark, []), str(tmp_path), vocabulary, end_id=2)
