"""Weighted PageRank by power iteration: each iteration is one join and one aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import SkewedKeys


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the `rank` of each distinct `node` from the edges (`src`, `dst`, `weight`).

    Teleport mass and the rank of dangling nodes are distributed uniformly. Iteration stops once the
    L1 change in ranks is at most `tolerance`. Both inputs are read repeatedly, so materialize them.
    """
    out_weights = edges.groupBy("src").agg(
        F.sum("weight").alias("outgoing"), count("*").alias("members")
    )
    out_weights = stored(out_weights, "outgoing")
    skewed_keys = SkewedKeys(out_weights, "src")
    transition_prob = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = skewed_keys.join(edges, out_weights, "src", ["dst"]).select(
        "src", "dst", transition_prob
    )
    transitions = stored(transitions, "shares")

    num_nodes = max(nodes.count(), 1)
    # `passes` is the fraction of a node's rank that propagates along its edges. The rest teleports.
    propagated_fraction = (
        when(col("src").isNotNull(), damping).otherwise(0.0).alias("passes")
    )
    ranks = nodes.join(out_weights, col("node") == col("src"), "left").select(
        "node",
        propagated_fraction,
        lit(0.0).alias("before"),
        lit(1 / num_nodes).alias("rank"),
    )
    while True:
        ranks = stored(ranks, "ranks")
        delta, propagated_mass = ranks.selectExpr(
            "sum(abs(rank - before))", "sum(rank * passes)"
        ).first()
        if (delta or 0) <= tolerance:
            return ranks.select("node", "rank")
        contribs = skewed_keys.join(
            transitions, ranks.select(col("node").alias("src"), "rank"), "src", ["dst"]
        )
        teleports = ranks.select(
            "node",
            "passes",
            "rank",
            lit((1 - propagated_mass) / num_nodes).alias("gain"),
        )
        all_contribs = teleports.union(
            contribs.selectExpr("dst", "0D", "0D", "share * rank")
        )
        ranks = (
            all_contribs.groupBy("node")
            .sum("passes", "rank", "gain")
            .toDF(*ranks.columns)
        )
