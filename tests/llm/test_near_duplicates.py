import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import to_multiset
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from wiredesk.llm import overlap
from wiredesk.llm.bag_minhash import compute_signatures
from wiredesk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from wiredesk.llm.ragged import Ragged, lengths_to_offsets
from wiredesk.llm.words import scramble


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_duplicate_classes(texts):
    shingle_counts = [
        Counter(zip(*(text.lower().split()[offset:] for offset in range(5))))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and not shingle_counts[a].keys().isdisjoint(
            shingle_counts[b]
        ):
            if weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8:
                new_label, old_label = sorted((labels[a], labels[b]))
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return dict(enumerate(labels))


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([3, 1, 0], [1, 2, 4]),
        ([1_000_000, 5], [600_000, 7]),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    weights = np.tile([one, other], (200, 1))
    keys = np.repeat(
        np.arange(200 * len(one), dtype=np.uint64).reshape(200, -1), 2, axis=0
    )
    elements = Ragged(
        scramble(keys[weights > 0], 1), lengths_to_offsets((weights > 0).sum(axis=1))
    )
    signatures = compute_signatures(elements, weights[weights > 0], 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    exact = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert estimates.mean() == pytest.approx(exact, abs=0.012)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 128, rel=0.35)


@pytest.mark.parametrize("crowd_size", [1, 6])
def test_duplicate_classes_match_brute_force(spark, many_tasks, crowd_size):
    rng = random.Random(5)
    texts = [generate_text(seed, 60) for seed in range(20)]
    for seed, num_copies in enumerate([2, 3, 5, 9, 40, 160], 100):
        original = generate_text(seed, 120)
        for copy_index in range(num_copies):
            truncated = " ".join(original.split()[: rng.randint(105, 120)])
            texts.append(
                replace_words(
                    truncated,
                    rng.sample(range(120), rng.randint(1, 4)),
                    f"c{copy_index % 50}x",
                )
            )
    shared_passage = generate_text(200, 70)
    texts += [
        f"{generate_text(seed, rng.randint(4, 30))} {shared_passage}"
        for seed in range(300, 360)
    ]
    chain_words = generate_text(400, 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)]
    texts += [texts[25].upper()] * 120 + ["la " * 100, "la " * 85, "la " * 40]
    rng.shuffle(texts)
    classes_df = assign_duplicate_classes(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(crowd_size=crowd_size),
    )
    assert {
        row.doc_id: row.class_id for row in classes_df.collect()
    } == brute_force_duplicate_classes(texts)


def test_large_group_below_threshold_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = overlap.verified
    monkeypatch.setattr(
        overlap,
        "verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    rng = random.Random(6)
    original = generate_text(1, 400)
    texts = [
        replace_words(original, rng.sample(range(5, 395, 5), 7), f"c{n}x")
        for n in range(1500)
    ]
    assert assign_duplicate_classes(
        make_documents_df(spark, enumerate(texts))
    ).count() == len(texts)
    assert sum(pair_counts) < 15 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [generate_text(seed, 104).split() for seed in (1, 2)]
    texts = [
        " ".join(part) for part in (words[0], words[0][:84], words[1], words[1][:83])
    ]
    assert to_multiset(
        assign_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    ) == to_multiset([(0, 0, False), (1, 0, True), (2, 2, False), (3, 3, False)])


def test_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), (None, "One."), (9, "ONE.")]
    )
    assignments = Counter(
        (row.doc_id, row.class_id) for row in assign_duplicate_classes(docs).collect()
    )
    assert assignments == {
        **{(doc_id, doc_id): 1 for doc_id in (0, 3, 4, 5, 6)},
        **{(1, 0): 1, (2, 0): 1, (9, 3): 1, (7, 7): 2, (None, None): 2},
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, None, None]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
