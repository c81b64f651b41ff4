import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from wiredesk.llm.batches import iter_text_slices
from wiredesk.llm.words import (
    ngrams,
    tokenize_alphanumeric,
    tokenize_whitespace,
    tokenize_with_stems,
)

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "B", "é", "É", "12345678", " ", "\n", " ", ".", "—"])
    ).map("".join),
    min_size=1,
)


def assert_one_to_one_mapping(hashes, expected):
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    flattened = [item for row in expected for item in row]
    assert (
        len(set(zip(hashes.values, flattened)))
        == len(set(flattened))
        == len(set(hashes.values))
    )


@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    array = pa.array(["skipped", *texts])[1:]
    assert_one_to_one_mapping(
        tokenize_alphanumeric(array), [re.findall(r"\w+", t.lower()) for t in texts]
    )
    assert_one_to_one_mapping(
        tokenize_whitespace(array), [t.lower().split() for t in texts]
    )


@given(TEXTS)
def test_ngrams_do_not_cross_text_boundaries(texts):
    words = [tuple(text.lower().split()) for text in texts]
    trigrams = [list(zip(row, row[1:], row[2:])) for row in words]
    hashes = tokenize_whitespace(pa.array(texts))
    assert_one_to_one_mapping(ngrams(hashes, 3), trigrams)
    expected_with_short = [
        row_trigrams or [row] * bool(row) for row_trigrams, row in zip(trigrams, words)
    ]
    assert_one_to_one_mapping(ngrams(hashes, 3, keep_short=True), expected_with_short)


def test_stems_share_hashes_with_identical_words():
    hashes = tokenize_with_stems(
        pa.array(["Clownishness, clown", "", "clowns"]), (5, 7)
    )
    expected = [["clown", "clownis", "clownishness", "clown"], [], ["clown", "clowns"]]
    assert_one_to_one_mapping(hashes, expected)


def test_slices_apply_size_limit_without_splitting_texts():
    batch = pa.record_batch({"text": ["abc", None, "de", "too long for one", "f"]})
    slices = [texts.to_pylist() for _, texts in iter_text_slices([batch], limit=5)]
    assert slices == [["abc", "", "de"], ["too long for one"], ["f"]]
