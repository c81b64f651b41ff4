"""Validate queries on a sample dataset against reference SQL, libraries and held-out labels."""

import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import to_multiset
from wiredesk.llm import queries
from wiredesk.llm.token_ids import get_vocabulary_path


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.embedding_neighbours, queries.secret_findings],
)
def test_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        sql = Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
        expected = connection.sql(sql)
        assert len(expected) > 0
        assert to_multiset(
            query(spark, sample_dir).select(expected.columns)
        ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query, label, folds, fold, least_accuracy",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.96),
        (queries.quality_scores, "quality", 3, 1, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, label, folds, fold, least_accuracy
):
    scores_pdf = query(spark, sample_dir).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(table(sample_dir, "documents").doc_id)
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(table(sample_dir, "labels"))
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= least_accuracy


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, datasets, tmp_path, query, label, folds, fold
):
    data_dir = str(datasets / "sf0.001")
    labels = table(data_dir, "labels")
    labels.loc[
        [zlib.crc32(b"%d" % n) % folds == fold for n in labels.doc_id], label
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table(data_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    before, after = (
        dict(query(spark, input_dir).select("doc_id", "score").collect())
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == pytest.approx(after)


def test_token_records_match_reference_token_ids(spark, sample_dir, library_ids):
    docs = table(sample_dir, "documents").sort_values("doc_id")
    token_ids = [np.array([*library_ids(text), 2], "<u4") for text in docs.text]
    lengths = np.array([len(ids) for ids in token_ids])
    expected = zip(
        docs.doc_id, lengths.cumsum() - lengths, lengths, map(zlib.crc32, token_ids)
    )
    assert to_multiset(queries.token_record_digests(spark, sample_dir)) == to_multiset(
        expected
    )


def test_token_totals_match_sentencepiece(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(queries.SENTENCEPIECE_VOCABULARY)
    )
    docs = table(sample_dir, "documents")
    counts = np.array([len(tokenizer.encode(text)) for text in docs.text])
    expected = zip(
        docs.doc_id, docs.text.str.encode("utf-8").str.len(), counts, counts > 4096
    )
    assert to_multiset(queries.token_totals(spark, sample_dir)) == to_multiset(expected)


def test_packing_efficiency_exceeds_99_percent(spark, sample_dir):
    chunks_pdf = queries.packed_pieces(spark, sample_dir).toPandas()
    sequence_lengths = chunks_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048
    assert sequence_lengths.mean() > 0.99 * 2048


def test_detects_all_verbatim_leaks_with_few_extra_matches(spark, sample_dir):
    docs = table(sample_dir, "documents")
    items = table(sample_dir, "benchmark")

    def normalize(texts):
        return texts.str.lower().str.findall(r"[^\W_]+").str.join(" ")

    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, doc_text in zip(docs.doc_id, normalize(docs.text))
        for item_id, item_text in zip(items.item_id, normalize(items.text))
        if item_text in doc_text
    }
    detected_leaks = set(
        to_multiset(
            queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
        )
    )
    assert verbatim_leaks and verbatim_leaks <= detected_leaks
    assert len(detected_leaks) <= 1.2 * len(verbatim_leaks)
