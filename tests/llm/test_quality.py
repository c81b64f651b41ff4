import pytest

from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from wiredesk.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    compute_quality_signals,
    score_quality,
)


def ids(spark, doc_ids):
    return make_df(spark, "doc_id LONG", [(doc_id,) for doc_id in doc_ids])


def generate_garbled_text(seed: int) -> str:
    """Generate low-quality text that is symbol-heavy, all uppercase or repetitive."""
    words = generate_text(seed, 60).split()
    return ["### ".join(words), " ".join(words).upper(), " ".join(words[:2] * 30)][
        seed % 3
    ]


@pytest.mark.parametrize("good_count", [300, 850])
def test_filters_low_quality_documents_without_negative_labels(spark, good_count):
    rows = [
        (
            n,
            (
                generate_text(n, 20 + n % 90)
                if n < good_count
                else generate_garbled_text(n)
            ),
        )
        for n in range(1000)
    ]
    docs = make_documents_df(spark, rows)
    model = fit_quality_model(
        compute_quality_signals(docs), ids(spark, range(0, good_count, 2))
    )
    assert model.prior == pytest.approx(good_count / 1000, abs=0.03)
    assert to_multiset(filter_by_quality(docs, model)) == to_multiset(
        make_documents_df(spark, rows[:good_count])
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 20 + n % 90)) for n in range(600)]
    )
    model = fit_quality_model(
        compute_quality_signals(docs), ids(spark, range(0, 600, 7))
    )
    assert filter_by_quality(docs, model).count() == 600


def test_estimates_prior_from_few_trusted_documents(spark):
    rows = [
        (n, generate_text(n, 20 + n % 90) if n < 170 else generate_garbled_text(n))
        for n in range(200)
    ]
    model = fit_quality_model(
        compute_quality_signals(make_documents_df(spark, rows)),
        ids(spark, range(0, 170, 4)),
    )
    assert model.prior == pytest.approx(0.85, abs=0.06)


def test_model_uses_all_documents_and_is_invariant_to_ids_and_order(spark):
    rows = [
        (n, generate_text(n, 20 + n % 90) if n < 170 else generate_garbled_text(n))
        for n in range(200)
    ]
    signals_df = compute_quality_signals(make_documents_df(spark, rows))
    trusted_ids = range(0, 170, 2)
    model = fit_quality_model(signals_df, ids(spark, trusted_ids))
    renumbered_df = signals_df.selectExpr("-doc_id AS doc_id", "signals").repartition(7)
    assert (
        fit_quality_model(renumbered_df, ids(spark, [-n for n in trusted_ids])) == model
    )
    assert (
        fit_quality_model(signals_df.where("doc_id != 199"), ids(spark, trusted_ids))
        != model
    )


def test_keeps_single_trusted_document(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 50)) for n in range(20)])
    model = fit_quality_model(compute_quality_signals(docs), ids(spark, [3]))
    assert model.prior == 1
    assert filter_by_quality(docs, model).where("doc_id = 3").count() == 1


def test_edge_case_rows(spark):
    signals_df = compute_quality_signals(
        make_documents_df(spark, make_edge_case_rows())
    )
    model = fit_quality_model(signals_df, ids(spark, [0, 6, 7, 7, None, 99]))
    scored_rows = score_quality(signals_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert dict(scored_rows)[0] == dict(scored_rows)[1]


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (2, None)]])
def test_all_documents_pass_when_none_are_trusted(spark, rows):
    signals_df = compute_quality_signals(make_documents_df(spark, rows))
    scores_df = score_quality(signals_df, fit_quality_model(signals_df, ids(spark, [])))
    assert to_multiset(scores_df) == to_multiset((doc_id, 1.0) for doc_id, _ in rows)
