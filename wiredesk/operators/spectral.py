"""Spectral embedding of a weighted graph that places nodes of the same community close together.

The embedding spans the leading eigenvectors of the modularity matrix, computed by block power
iteration. Each iteration multiplies the embedding by that matrix (a join and an aggregation) and
then orthonormalizes its columns, which only requires collecting a small Gram matrix to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, xxhash64

from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import SkewedKeys
from wiredesk.workers import ship_package


def compute_spectral_embedding(
    edges: DataFrame, dimensions: int, iterations: int = 6
) -> DataFrame:
    """Compute the `position` of each `node` from unique undirected edges (`a`, `b`, `weight`)."""
    ship_package(edges.sparkSession)
    symmetric = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = edges.select(inline(symmetric), "weight").toDF("node", "to", "weight")
    edges = stored(edges, "edges")
    degree_aggs = F.sum("weight").alias("degree"), count("*").alias("members")
    degrees = stored(edges.groupBy("node").agg(*degree_aggs), "degrees")
    hot_keys = SkewedKeys(degrees, "node")

    nodes = degrees.select(
        "node", "degree", pseudorandom_vector("node", dimensions).alias("position")
    )
    for _ in range(iterations):
        joined = hot_keys.join(
            edges, _center_embeddings(nodes, dimensions, whiten=True), "node", ["to"]
        )
        weighted_sum = vector_sum(col("position"), dimensions, col("weight"))
        nodes = (
            joined.groupBy("to").agg(F.sum("weight"), weighted_sum).toDF(*nodes.columns)
        )
        nodes = stored(nodes, "positions")
    return _center_embeddings(nodes, dimensions, whiten=False)


def pseudorandom_vector(seed_col: str, dimensions: int) -> Column:
    """Return a deterministic vector of values in [-1, 1], seeded by a column."""
    return F.transform(
        lit(list(range(dimensions))), lambda i: xxhash64(seed_col, i) / 2.0**63
    )


def vector_sum(
    vectors: Column, dimensions: int, weights: Column | float = 1.0
) -> Column:
    """Return an aggregate expression for the weighted element-wise sum of an array column."""
    return array(*(F.sum(vectors[i] * weights) for i in range(dimensions)))


def _center_embeddings(nodes: DataFrame, dimensions: int, whiten: bool) -> DataFrame:
    """Subtract the component explained by node degree, and optionally whiten the residual."""

    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        embeddings = batch["position"].flatten().to_numpy().reshape(-1, dimensions)
        return embeddings, batch["degree"].to_numpy()

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions + 2, dimensions + 2))
        for batch in batches:
            augmented = np.column_stack([*to_arrays(batch), np.ones(len(batch))])
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    gram = np.zeros((dimensions + 2, dimensions + 2))
    partial_grams = nodes.mapInArrow(compute_partial_gram, "cell LONG, value DOUBLE")
    for cell, value in partial_grams.groupBy("cell").sum("value").collect():
        gram.flat[cell] = value
    transform = np.vstack([np.eye(dimensions), -gram[-1, :-2] / (gram[-1, -2] or 1)])
    if whiten:
        eigvals, eigvecs = np.linalg.eigh(transform.T @ gram[:-1, :-1] @ transform)
        transform = (
            transform
            @ eigvecs
            / np.sqrt(eigvals.clip(min=1e-12 * eigvals.max(initial=1e-200)))
        )

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (np.column_stack(to_arrays(batch)) @ transform).ravel()
            embeddings = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, dimensions), values
            )
            yield pa.record_batch({"node": batch["node"], "position": embeddings})

    return nodes.mapInArrow(apply_transform, nodes.drop("degree").schema.toNullable())
