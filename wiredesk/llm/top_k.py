"""Exact top-k maximum inner product search (MIPS).

Based on Li et al., "FEXIPRO: fast and exact inner product retrieval" (2017). Candidates are scanned
in descending norm order, and a query terminates early once the product of the norms falls below its
k-th best score. Vectors are rotated onto the candidates' singular vectors, so the leading
components account for most of an inner product and the Cauchy-Schwarz inequality bounds the
residual. Only pairs that pass this bound are scored. Scoring uses the original vectors, so rounding
in the rotation never changes a result.

Candidates are range-partitioned by norm into *bands*, and queries are hashed into *blocks*. The
unit of work is a *tile*, one block searched against one band. A query is routed only to bands whose
norms are large enough to affect its top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    desc,
    lit,
    row_number,
    size,
    spark_partition_id,
    sqrt,
    struct,
)

from wiredesk.llm.batches import prepare
from wiredesk.llm.ragged import Ragged, concat_ranges
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import explode_range, salt, get_shuffle_partitions

_HEAD_ENERGY = 0.85
_STEP = 512
_PAIR_BATCH_SIZE = 8192
# Relax bounds by this fraction of the norm product, which far exceeds any rounding error.
_MARGIN = 1e-9


class Vectors(NamedTuple):
    """Vectors with their norms and `heads` (leading rotated components plus the residual norm)."""

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, basis: "Basis") -> "Vectors":
        exact = _to_matrix(rows, len(basis.directions))
        head, residual = np.split(exact @ basis.directions, [basis.head_size], axis=1)
        heads = np.column_stack([head, np.linalg.norm(residual, axis=1)])
        return cls(
            rows["vec_id"].to_numpy(), exact, np.linalg.norm(heads, axis=1), heads
        )

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(array[rows] for array in self))


class Basis(NamedTuple):
    """Right singular vectors as columns, by descending singular value, and the head dimension."""

    directions: np.ndarray
    head_size: int


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, tile_values: int = 1 << 20
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and a `vector` of longs or doubles; integer scores are exact as long
    as they fit in 64 bits. A candidate with the query's own id is excluded, and ties are broken by
    the smaller id. Rows with a null id or vector, or a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. Other columns are ignored. Each band or block holds about `tile_values` components.
    """
    spark = candidates.sparkSession
    prepare(spark)
    score_type = candidates.schema["vector"].dataType.elementType.simpleString()
    queries, candidates = (
        stored(_filter_valid_vectors(df), "vectors") for df in (queries, candidates)
    )
    shape_aggs = F.count("*"), F.max(size("vector"))
    shapes = [df.agg(*shape_aggs).first() for df in (queries, candidates)]
    dim = max(1, *(max_dim or 0 for _, max_dim in shapes))
    block_count, band_count = (count * dim // tile_values + 1 for count, _ in shapes)

    basis = _compute_singular_basis(candidates, dim)
    banded = candidates.repartitionByRange(band_count, desc("norm"), "vec_id")
    banded = stored(banded.withColumn("band", spark_partition_id()), "bands")

    def search_tile(block: pa.Table, band: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(block, basis)
        thresholds = block["floor"].to_numpy().copy()
        rows, ids, scores = search(
            query_vectors, Vectors.of(band, basis), k, thresholds
        )
        return pa.table(
            {"query_id": query_vectors.ids[rows], "vec_id": ids, "score": scores}
        )

    cogroup_inputs = (
        _route_queries_to_bands(queries, banded, basis, k).withColumn(
            "block", salt(["vec_id"], block_count)
        ),
        banded.withColumn("block", explode_range(lit(block_count))),
    )
    # Tiles are small but compute-heavy. Fix the partition count so AQE does not coalesce by size.
    blocks, bands = (
        df.repartition(get_shuffle_partitions(df), "block", "band").groupBy(
            "block", "band"
        )
        for df in cogroup_inputs
    )
    matches = blocks.cogroup(bands).applyInArrow(
        search_tile, f"query_id LONG, vec_id LONG, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search(
    queries: Vectors, candidates: Vectors, k: int, thresholds: np.ndarray
) -> list[np.ndarray]:
    """Find each query's top `k` candidates that score at or above its threshold.

    Returns arrays of query row indices, candidate ids and scores. `thresholds` holds a lower bound
    on each query's k-th best score and is tightened in place during the search.
    """
    # Duplicate vectors tie and smaller ids rank first, so keep `k` plus one for a self-match.
    candidates = _limit_duplicate_vectors(candidates, k + 1)
    candidates = candidates.take(np.argsort(-candidates.norms, kind="stable"))
    results = [[np.zeros(0, np.int64), candidates.ids[:0], candidates.exact[:0, 0]]]
    for query_start in range(0, len(thresholds), _STEP):
        active_rows = np.arange(query_start, min(query_start + _STEP, len(thresholds)))
        top_k = results[0]
        for chunk_start in range(0, len(candidates.ids), _STEP):
            chunk = candidates.take(slice(chunk_start, chunk_start + _STEP))
            upper_bounds = queries.norms[active_rows] * chunk.norms[0]
            cutoffs = thresholds[active_rows] - _MARGIN * upper_bounds
            active_rows = active_rows[upper_bounds >= cutoffs]
            cutoffs = cutoffs[upper_bounds >= cutoffs]
            if not len(active_rows):
                break
            rows, columns = np.nonzero(
                queries.heads[active_rows] @ chunk.heads.T >= cutoffs[:, None]
            )
            rows = active_rows[rows]
            scores = _products(queries.exact, rows, chunk.exact, columns)
            is_match = (scores >= thresholds[rows]) & (
                queries.ids[rows] != chunk.ids[columns]
            )
            new_matches = (
                rows[is_match],
                chunk.ids[columns[is_match]],
                scores[is_match],
            )
            top_k = _select_top_k(
                *map(np.concatenate, zip(top_k, new_matches)), k, thresholds
            )
        results.append(top_k)
    return list(map(np.concatenate, zip(*results)))


def _route_queries_to_bands(
    queries: DataFrame, banded: DataFrame, basis: Basis, k: int
) -> DataFrame:
    """Replicate each query to every `band` that could meet its initial score threshold.

    The threshold, returned as `floor`, comes from searching the candidates with the largest norms.
    """
    band_stats = sorted(banded.groupBy("band").agg(F.max("norm")).collect())
    bands, max_norms = np.array(band_stats).reshape(-1, 2).T
    first_band = banded.where(F.col("band").isin(bands[:1].astype(int).tolist()))
    seed_candidates = first_band.orderBy(desc("norm"), "vec_id").limit(_STEP + k)
    seed_candidates = Vectors.of(seed_candidates.toArrow(), basis)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vectors = Vectors.of(batch, basis)
            thresholds = np.full(len(batch), -np.inf)
            search(query_vectors, seed_candidates, k, thresholds)
            min_norms = np.divide(
                thresholds,
                query_vectors.norms,
                np.zeros(len(batch)),
                where=thresholds > 0,
            )
            band_counts = np.searchsorted(
                -max_norms * (1 + _MARGIN), -min_norms, "right"
            )
            band_ends = np.append(0, bands + 1).astype(np.int32)[band_counts]
            names = [*batch.schema.names, "floor", "end"]
            yield pa.record_batch([*batch.columns, thresholds, band_ends], names)

    routed = queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, floor DOUBLE, end INT"
    )
    return routed.select(
        "vec_id", "vector", "floor", explode_range(F.col("end")).alias("band")
    )


def _limit_duplicate_vectors(vectors: Vectors, max_copies: int) -> Vectors:
    """Keep at most `max_copies` of each distinct vector, preferring the smallest ids."""
    row_bytes = vectors.exact.view(
        f"V{vectors.exact.itemsize * vectors.exact.shape[1]}"
    ).ravel()
    _, groups, sizes = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return vectors.take(
        np.lexsort((vectors.ids, groups))[concat_ranges(0, sizes) < max_copies]
    )


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), right.dtype)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        pairs = slice(start, start + _PAIR_BATCH_SIZE)
        scores[pairs] = np.einsum("ij,ij->i", left[rows[pairs]], right[columns[pairs]])
    return scores


def _select_top_k(
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> list[np.ndarray]:
    order = np.lexsort((ids, -scores, rows))
    ranks = concat_ranges(0, np.unique(rows, return_counts=True)[1])
    kth_indices = order[ranks == k - 1]
    thresholds[rows[kth_indices]] = scores[kth_indices]
    return [array[order[ranks < k]] for array in (rows, ids, scores)]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = rows.select(
        F.col("vec_id").cast("long"), "vector", sqrt(squared_norm).alias("norm")
    )
    valid = with_norm.where(
        F.col("vec_id").isNotNull() & (F.col("norm") < float("inf"))
    )
    deduplicated = valid.groupBy("vec_id").agg(
        F.max(struct("vector", "norm")).alias("kept")
    )
    return deduplicated.select("vec_id", "kept.*")


def _to_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    vectors = Ragged.of_lists(rows["vector"])
    matrix = np.zeros((len(rows), dim), vectors.values.dtype)
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _compute_singular_basis(candidates: DataFrame, dim: int) -> Basis:
    """Compute the candidates' singular vectors from the sum of per-partition Gram matrices."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch, dim).astype(np.float64)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partials = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell LONG, value DOUBLE"
    )
    cells, values = (
        col.to_numpy() for col in partials.groupBy("cell").sum("value").toArrow()
    )
    gram = np.bincount(cells, values, dim * dim).reshape(dim, dim)
    directions, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    head_size = (
        np.searchsorted(eigenvalues.cumsum(), _HEAD_ENERGY * eigenvalues.sum()) + 1
    )
    return Basis(directions, int(head_size))
