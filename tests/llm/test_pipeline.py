from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 30)


def dataset(data_dir, rows, labels) -> str:
    tables = {
        "documents": make_arrow_table("doc_id LONG, text STRING", rows),
        "labels": make_arrow_table("doc_id LONG, quality INT", labels),
        "benchmark": make_arrow_table(
            "item_id LONG, text STRING", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_run_applies_every_stage(spark, tmp_path, library_ids):
    clean = {n: generate_text(n, 80 + n % 50) for n in range(300)}
    low_quality = {
        n: generate_text(n, 80).replace(" ", "### ") for n in range(300, 360)
    }
    duplicates = {400: clean[1], 401: replace_words(clean[2], [40])}
    contaminated = {402: f"{generate_text(402, 60)} {BENCHMARK_ITEM}"}
    # Dummy password, not a real credential.
    with_secret = {403: f"{generate_text(403, 300)} password: madeupword"}
    rows = list((clean | low_quality | duplicates | contaminated | with_secret).items())
    labels = [(n, 1) for n in [*range(0, 300, 2), *range(400, 404)]]

    token_counts = Counter()
    for chunk in corpus_pipeline.run(spark, dataset(tmp_path, rows, labels)).collect():
        token_counts[chunk.doc_id] += chunk.length
    expected_texts = clean | {403: with_secret[403].replace("madeupword", "[SECRET]")}
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in expected_texts.items()
    }


def test_interrupted_build_resumes_and_writes_token_ids(
    spark, tmp_path, monkeypatch, library_ids
):
    clean = {n: generate_text(n, 150 * n) for n in range(1, 8)}
    data_dir = dataset(
        tmp_path, [*clean.items(), (20, clean[1]), (21, BENCHMARK_ITEM)], []
    )
    output_dir = str(tmp_path / "output")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "redact_secrets", interrupt)
        corpus_pipeline.build(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "drop_near_duplicates", interrupt)
    sequences = spark.read.parquet(
        corpus_pipeline.build(spark, data_dir, output_dir)
    ).collect()

    written_chunks = Counter(
        (doc_id, *token_ids)
        for row in sequences
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        )
    )
    token_ids_by_doc = {
        doc_id: [*library_ids(text), 0] for doc_id, text in clean.items()
    }
    assert written_chunks == Counter(
        (doc_id, *token_ids[max(end - 2048, 0) : end])
        for doc_id, token_ids in token_ids_by_doc.items()
        for end in range(len(token_ids), 0, -2048)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path, name, stage):
    docs = make_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, docs, dataset(tmp_path, [], [(n, 1) for n in range(8)]))
    assert result_df.dtypes == docs.dtypes
    assert {6, 7, None} <= {row.doc_id for row in result_df.collect()}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, dataset(tmp_path, [], [])).collect() == []
