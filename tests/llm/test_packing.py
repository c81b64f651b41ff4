import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wiredesk.llm.packing import (
    assemble_sequences,
    pack_best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)


def brute_force_sequence_lengths(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths; assert (sequence, offset, length) entries are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@given(st.data(), st.integers(1, 40))
def test_batched_packing_matches_sequential_best_fit(data, capacity):
    length_counts = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 25))
    )
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run in pack_best_fit_decreasing(length_counts, capacity)
        for sequence_index, slot in (
            divmod(i, run.per_sequence) for i in range(run.pieces)
        )
    ]
    assert get_contiguous_sequence_lengths(placements) == brute_force_sequence_lengths(
        Counter(length_counts).elements(), capacity
    )


def test_distributed_packing_matches_global_best_fit(spark, many_tasks):
    rng = random.Random(1)
    lengths = [
        rng.choice([37, rng.randint(1, 100), rng.randint(1, 100)]) for _ in range(1500)
    ]
    rows = [(doc_id // 2, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = with_conflicting_columns(
        make_df(spark, "doc_id LONG, number INT, size LONG", rows)
    )
    chunks_df = chunks_df.withColumns(
        {"piece": chunks_df["number"], "length": chunks_df["size"]}
    )
    packed_df = pack_pieces(chunks_df, 100)
    assert to_multiset(packed_df.select("doc_id", "piece", "length")) == to_multiset(
        rows
    )
    assert to_multiset(
        packed_df.select("rank", "cell", "row").distinct()
    ) == to_multiset([("mine",) * 3])
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_sequence_lengths(placements) == brute_force_sequence_lengths(
        lengths, 100
    )


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, library_ids):
    rows = [
        *make_edge_case_rows(),
        *((size, " a" * size) for size in (62, 63, 64, 127)),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 0], "<u4")
        for chunk_index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), vocabulary, 0, 64), 64
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert to_multiset(expected) == to_multiset(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )


def test_empty_table(spark, vocabulary):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), vocabulary, 0, 64), 64
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            make_df(spark, "doc_id LONG, piece INT, length LONG", [(1, 0, length)]), 64
        )
