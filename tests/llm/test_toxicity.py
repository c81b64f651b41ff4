"""Tests for the toxicity classifier. The abusive sentences are synthetic training data."""

from tests.building import make_df
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from wiredesk.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)


def labels(spark, rows):
    return make_df(spark, "doc_id LONG, toxic INT", rows)


def scores(spark, model, texts):
    scores_by_id = dict(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


def test_counterfactuals_swap_whole_words_within_their_group():
    groups = [("men", "women"), ("deaf", "blind", "disabled")]
    assert list(generate_counterfactuals("Deaf men, mending", groups)) == [
        "deaf mending",
        "deaf women mending",
        "men mending",
        "blind men mending",
        "disabled men mending",
    ]


def test_fairness_penalty_reduces_identity_bias_and_still_flags_abuse(spark):
    insults = ["idiots", "morons", "scum", "trash", "losers"]
    toxic_texts = [
        f"{generate_text(n, 8)}. Those gay {insults[n % 5]} again!" for n in range(60)
    ]
    texts = toxic_texts + [
        f"{generate_text(n, 8)}. Those trains again!" for n in range(100, 400)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))]
    )
    eval_texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "You straight idiots.",
    ]

    biased_scores = scores(
        spark, fit_toxicity(docs_df, labels_df, TrainingConfig(fairness=0)), eval_texts
    )
    assert biased_scores[0] > 0.5 > biased_scores[1]
    neutral_score, counterfactual_score, insult_score = scores(
        spark, fit_toxicity(docs_df, labels_df), eval_texts
    )
    assert neutral_score < 0.1 and abs(neutral_score - counterfactual_score) < 0.01
    assert insult_score > 0.7


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"{generate_text(n, 9)} {'idiot' * (n % 4 == 0)}")
            for n in range(20, 100)
        ),
    ]
    label_rows = [(n, int(n >= 20 and n % 4 == 0)) for n in range(100)]
    label_rows += [(None, 1), (21, None), (22, 1), (24, 1), (999, 1)]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        labels(spark, label_rows),
        TrainingConfig(max_rows=80),
    )
    results = score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(results) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.3 for row in results)
    assert scores(spark, model, [f"{generate_text(1, 30_000)} IDIOT!"])[0] > 0.5


def test_handles_empty_training_data(spark):
    model = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert scores(spark, model, ["idiot", None]) == [0, 0]
    assert scores(spark, model, []) == []
    empty_text_df = make_documents_df(spark, [(1, None), (2, "")])
    empty_text_model = fit_toxicity(empty_text_df, labels(spark, [(1, 1), (2, 0)]))
    assert 0.4 < scores(spark, empty_text_model, ["any text"])[0] < 0.6
