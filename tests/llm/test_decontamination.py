from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wiredesk.llm.alignment import Spans, compute_local_alignments
from wiredesk.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from wiredesk.llm.ragged import lengths_to_offsets

WORDS = st.lists(st.integers(2, 5), min_size=1, max_size=20)
ITEM = generate_text(11, 40)
LONG_ITEM = generate_text(12, 400)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id LONG, text STRING", rows))


def brute_force_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(st.lists(st.tuples(WORDS, WORDS), min_size=1))
def test_alignments_match_reference_smith_waterman(pairs):
    def make_spans(rows):
        lengths = np.array([len(row) for row in rows])
        return Spans(np.concatenate(rows), lengths_to_offsets(lengths)[:-1], lengths)

    alignments = compute_local_alignments(*map(make_spans, zip(*pairs)))
    for (item, passage), (score, start, end) in zip(pairs, alignments):
        assert score == brute_force_alignment_score(item, passage)
        assert score == brute_force_alignment_score(item, passage[start:end])


@pytest.mark.parametrize("shard_bytes", [8 << 20, 1500])
def test_detects_edited_copies_and_keeps_clean_documents(spark, shard_bytes):
    words = ITEM.split()
    leaked_texts = {
        20: ", ".join(words).upper(),
        21: replace_words(ITEM, range(2, 40, 5)),
        22: " ".join([*words[:10], "as it were", *words[10:25], *words[28:]]),
        23: " ".join(LONG_ITEM.split()[200:230]),
        24: f"{ITEM} {ITEM}",
    }
    hard_negatives = [(30, " ".join(words[:12])), (31, " ".join(reversed(words)))]
    clean_rows = [*make_edge_case_rows(), *hard_negatives]
    contaminated_rows = [
        (n, f"{generate_text(50, 5000)} {text} {generate_text(51, 9)}")
        for n, text in leaked_texts.items()
    ]
    docs = make_documents_df(
        spark, [*clean_rows, *contaminated_rows, (None, ITEM), (None, ITEM)]
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, ITEM), (1, ITEM), (None, LONG_ITEM), (3, None), (4, "One.")]
    )
    config = MatchConfig(shard_bytes=shard_bytes)
    assert to_multiset(find_contamination(docs, benchmark_df, config)) == to_multiset(
        [
            (20, 1, 1.0, 5000, 5040),
            (21, 1, 56 / 80, 5000, 5040),
            (22, 1, 68 / 80, 5000, 5040),
            (23, None, 60 / 800, 5000, 5030),
            (24, 1, 1.0, 5040, 5080),
            *[(None, 1, 1.0, 0, 40)] * 2,
        ]
    )
    assert to_multiset(drop_contaminated(docs, benchmark_df, config)) == to_multiset(
        make_documents_df(spark, clean_rows)
    )


def test_detects_frequently_leaked_items_but_ignores_common_phrases(spark):
    common_phrase = "which of the following statements is true"
    excerpt = " ".join(LONG_ITEM.split()[:30])
    texts = [
        f"{generate_text(seed, 20)} {(ITEM, excerpt, common_phrase)[seed % 3]}"
        for seed in range(100, 400)
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [(1, ITEM), (2, LONG_ITEM), (3, f"{common_phrase} {generate_text(13, 12)}")],
    )
    matches = find_contamination(
        make_documents_df(spark, enumerate(texts, 100)), benchmark_df
    ).collect()
    assert Counter((row.doc_id % 3, row.item_id) for row in matches) == {
        (0, 1): 100,
        (1, 2): 100,
    }


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, ITEM)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
