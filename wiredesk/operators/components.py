"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each step
merges every node into the neighbour with the smallest hash. This shrinks any graph, including long
chains, by a constant factor. Components contracted to a single node drop out of later steps.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wiredesk.operators.reuse import checkpoint_reliably, stored
from wiredesk.operators.skew import (
    SkewedKeys,
    MergeableAggregate,
    with_group_aggregates,
)

# With a fixed hash seed, a star or clique of any size contracts fully in two steps.
_STEPS_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` ID to each `node` that has an edge (`a`, `b`) to another node.

    IDs should be short, such as numbers or digests. Edges of high-degree nodes are split across tasks.
    """
    edges = stored(_deduplicate_edges(edges), "links")
    contractions = []
    for step in count():
        mapping = stored(_find_merge_targets(edges, step // _STEPS_PER_HASH), "merges")
        skewed_nodes = SkewedKeys(mapping, "node")
        contractions.append((mapping, skewed_nodes))
        for join_key, other_key in ("ab", "ba"):
            targets = mapping.select(
                col("node").alias(join_key), col("target").alias(f"new_{join_key}")
            )
            edges = skewed_nodes.join(edges, targets, join_key, [other_key])
        edges = stored(
            _deduplicate_edges(edges.select("new_a", "new_b").toDF("a", "b")), "links"
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()[0].select("node", col("target").alias("component"))
    for mapping, skewed_nodes in reversed(contractions):
        joined = skewed_nodes.join(
            mapping, labels.toDF("target", "component"), "target", ["node"], "left"
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return stored(labels, "components")


def with_component_aggregates(
    df: DataFrame, edges: DataFrame, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over the connected component of each row's `node`, including the row itself."""
    duplicate_nodes = df.groupBy("node").count().where(col("count") > 1).select("node")
    components = connected_components(edges).join(duplicate_nodes, "node", "full")
    components = components.withColumn("component", coalesce("component", "node"))
    labelled = checkpoint_reliably(
        df.dropna(subset="node").join(components, "node", "left")
    )

    # Singleton rows use their own values as the aggregates, which avoids another shuffle.
    is_singleton = col("component").isNull()
    singleton_values = {
        name: col(v) if isinstance(v, str) else v for name, (_, v) in aggregates.items()
    }
    aggregated = with_group_aggregates(
        labelled.where(~is_singleton), "component", df.columns, **aggregates
    )
    return aggregated.unionByName(
        labelled.where(is_singleton).withColumns(singleton_values)
    ).drop("component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        F.min("best")["node"].alias("target"), F.count("*").alias("members")
    )
