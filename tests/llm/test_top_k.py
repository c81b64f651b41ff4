import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpus import with_conflicting_columns
from wiredesk.llm import top_k
from wiredesk.llm.top_k import Basis, Vectors, top_inner_products


def make_vectors_df(spark, rows, element_type="LONG"):
    return with_conflicting_columns(
        make_df(spark, f"vec_id LONG, vector ARRAY<{element_type}>", list(rows))
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda idx: (-scores[idx], idx)
        )
        yield from (
            (query_id, rank, idx, scores[idx])
            for rank, idx in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize("tile_values", [1 << 20, 1200])
def test_matches_brute_force(spark, many_tasks, tile_values):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(2400, 8)) * rng.lognormal(1, 1, (2400, 1))).astype(
        np.int64
    )
    matrix[::3] = 3 * matrix[np.linalg.norm(matrix, axis=1).argsort()[-100]]
    matrix[::70] = 0
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, tile_values
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(matrix, range(0, 2400, 10), 5)
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(4)
    matrix = (
        rng.normal(size=(20_000, 32)) * 0.8 ** np.arange(32) @ rng.normal(size=(32, 32))
    )
    basis = Basis(np.linalg.svd(matrix, full_matrices=False)[2].T, 10)
    vectors = Vectors.of(
        pa.table({"vec_id": range(len(matrix)), "vector": list(matrix)}), basis
    )
    pair_counts = []
    original_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_products(*args),
    )
    _, ids, _ = top_k.search(vectors.take(slice(20)), vectors, 3, np.full(20, -np.inf))
    assert ids.tolist() == [row[2] for row in brute_force_top_k(matrix, range(20), 3)]
    assert sum(pair_counts) < 0.05 * 20 * len(matrix)


def test_duplicate_vectors_are_not_scored_exhaustively(monkeypatch):
    matrix = np.random.default_rng(5).integers(-9, 10, (6000, 16))
    matrix[::3] = 9
    table = pa.table({"vec_id": range(len(matrix)), "vector": list(matrix)})
    vectors = Vectors.of(table, Basis(np.eye(16), 14))
    pair_counts = []
    original_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_products(*args),
    )
    duplicates = vectors.take(slice(0, 60, 3))
    reversed_vectors = vectors.take(np.arange(6000)[::-1])
    _, ids, _ = top_k.search(duplicates, reversed_vectors, 5, np.full(20, 9.0 * 9 * 16))
    assert ids.tolist() == [
        row[2] for row in brute_force_top_k(matrix, range(0, 60, 3), 5)
    ]
    assert sum(pair_counts) == 20 * 6


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (4, [-1.0, -1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 9.0]),
        (7, [np.nan]),
        (8, [np.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, "DOUBLE")
    result_df = top_inner_products(
        vectors_df.where("NOT vec_id <=> 2 AND NOT vec_id <=> 4"), vectors_df, 5
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 1, 3, 0),
            (1, 2, 2, -3),
            (1, 3, 4, -3),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
            (3, 3, 4, 0),
        ]
    )


@pytest.mark.parametrize("queries, candidates", [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    input_dfs = (
        make_vectors_df(spark, [(1, [1])] * count) for count in (queries, candidates)
    )
    assert top_inner_products(*input_dfs, 5).collect() == []
