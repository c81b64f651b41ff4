"""Exact multiset similarity: verify candidate pairs and build edges without an all-pairs join.

A `bags` DataFrame has an `id` and `tokens`, with one token per shingle occurrence, so the Jaccard
similarity of two token sets equals the weighted Jaccard similarity of the bags (multisets).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import SkewedKeys, explode_range, join_key_counts, salt

_TILE_SIZE = 256
_PARITY_WORDS = 16
_ROUNDING_TOLERANCE = 1e-7


def verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the materialised pairs (`a`, `b`) that meet the threshold, handling skew on `a`."""
    skewed_keys = SkewedKeys(pairs.groupBy("a").agg(count("*").alias("members")), "a")
    bags = bags.select("id", "tokens")
    joined = skewed_keys.join(pairs, bags.toDF("a", "a_tokens"), "a", ["b"])
    joined = joined.join(bags.toDF("b", "b_tokens"), "b")
    overlap = F.size(array_intersect("a_tokens", "b_tokens"))
    is_similar = F.size("b_tokens") <= _max_match_size(
        F.size("a_tokens"), overlap, threshold
    )
    return joined.where(is_similar).select(pairs.columns)


def find_similarity_edges(bags: DataFrame, threshold: float) -> DataFrame:
    """Return similarity edges (`a`, `b`) with the same connected components as all similar pairs.

    Uses prefix filtering: two similar bags share one of their rarest tokens, which serves as the
    blocking key. Bags that only share boilerplate never share a block. Each block member is first
    compared with the pivot, the most representative member, which resolves a cluster of
    near-duplicates in linear time. Only unresolved members are compared with the rest of the block,
    in salted tiles, where a parity bitmap filter prunes most pairs.
    """
    prefix_index = stored(_build_prefix_index(bags, threshold), "rarest")
    members = stored(_select_block_candidates(prefix_index), "blocks")
    pivot_candidates = members.where(
        (col("id") != col("pivot.id")) & _passes_size_filter(col("pivot"))
    )
    pairs = (
        pivot_candidates.select("pivot.id", "id", "pivot.typical")
        .toDF("a", "b", "typical")
        .distinct()
    )
    pivot_edges = stored(verified(stored(pairs, "pairs"), bags, threshold), "links")
    profiles = prefix_index.where("profile IS NOT NULL").select("id", "profile")
    remaining_pairs = _generate_candidate_pairs(
        _find_unresolved_blocks(members, pivot_edges).join(profiles, "id"), threshold
    )
    return pivot_edges.select("a", "b").union(
        verified(stored(remaining_pairs, "pairs"), bags, threshold)
    )


def _max_match_size(size: Column, overlap: Column, threshold: float) -> Column:
    """Return the maximum size of a bag that can match one of `size`, given their `overlap`."""
    return floor(overlap * (1 + 1 / threshold) - size + _ROUNDING_TOLERANCE)


def _passes_size_filter(other: Column) -> Column:
    return (other["size"] <= col("room")) & (col("size") <= other["room"])


def _build_prefix_index(bags: DataFrame, threshold: float) -> DataFrame:
    """Index each bag by every token that could be the rarest one it shares with a similar bag.

    `room` is the maximum size of such a match. A bag's first entry carries its `profile`: the
    number of tokens it shares with any other bag, and the parity of their count per hash bucket.
    """
    bag_tokens = bags.select(
        "id",
        F.hash("tokens").alias("variant"),
        F.size("tokens").alias("size"),
        "tokens",
    ).select("id", "variant", "size", explode("tokens").alias("token"))
    token_counts = (
        bag_tokens.groupBy("token")
        .agg(count("*").alias("members"))
        .where("members > 1")
    )
    shared_tokens = join_key_counts(
        bag_tokens, stored(token_counts, "tokens"), "token", ["id"]
    )
    bit = expr("shiftleft(1L, int(token & 63))")
    word = pmod(F.hash("token"), _PARITY_WORDS)
    parities = (
        bit_xor(bit * (col("word") == n).cast("long")) for n in range(_PARITY_WORDS)
    )
    ranked = (
        shared_tokens.withColumn("word", word)
        .groupBy("id", "variant", "size")
        .agg(
            sort_array(collect_list(struct("members", "token")))["token"].alias(
                "shared"
            ),
            (F.sum(floor(8 * log2("members"))) / col("size")).alias("typical"),
            count("*").alias("n_shared"),
            array(*parities).alias("parities"),
        )
    )
    overlap_slack = col("n_shared") - ceil(
        threshold * col("size") - _ROUNDING_TOLERANCE
    )
    prefix_tokens = posexplode(
        F.slice("shared", 1, greatest(overlap_slack + 1, lit(0)).cast("int"))
    )
    max_size = _max_match_size(col("size"), col("n_shared") - col("place"), threshold)
    profile = when(col("place") == 0, struct("n_shared", "parities"))
    return ranked.select("*", prefix_tokens.alias("place", "token")).select(
        "token",
        "id",
        "size",
        "typical",
        max_size.alias("room"),
        profile.alias("profile"),
    )


def _select_block_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return entries that may match within their block, with its most representative as `pivot`."""
    prefix_index = prefix_index.drop("profile")
    blocks = prefix_index.groupBy("token").agg(
        count("*").alias("members"),
        F.max(struct("typical", "id", "size", "room")).alias("pivot"),
        struct(F.min("size").alias("size"), F.max("room").alias("room")).alias(
            "easiest"
        ),
    )
    blocks = stored(
        blocks.where("members > 1 AND easiest.size <= easiest.room"), "pivots"
    )
    members = join_key_counts(prefix_index, blocks, "token", ["id"])
    return members.where(_passes_size_filter(col("easiest"))).drop("easiest", "members")


def _find_unresolved_blocks(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return members of blocks with more than one `leader`, with the top-ranked one as `chief`."""
    leaders = pivot_edges.groupBy(col("b").alias("id")).agg(
        F.max(struct("typical", col("a").alias("id"))).alias("leader")
    )
    leader = greatest("leader", struct("typical", "id")).alias("leader")
    with_leaders = members.join(leaders, "id", "left").select(
        "token", "id", "size", "room", leader
    )
    with_leaders = stored(with_leaders, "leaders")
    blocks = with_leaders.groupBy("token").agg(
        count("*").alias("members"),
        F.max("leader").alias("chief"),
        F.min("leader").alias("least"),
    )
    blocks = stored(blocks.where("chief != least").drop("least"), "mixed")
    return join_key_counts(with_leaders, blocks, "token", ["id"])


def _generate_candidate_pairs(unresolved: DataFrame, threshold: float) -> DataFrame:
    """Return within-block pairs with different leaders that pass the size and parity filters."""
    num_tiles = ceil(col("members") / _TILE_SIZE).cast("int")
    replicated = unresolved.where("leader != chief").select(
        "token",
        explode_range(num_tiles).alias("tile"),
        struct("id", "size", "room", "leader", "profile").alias("out"),
    )
    candidates = unresolved.withColumn("tile", salt(["id"], num_tiles)).join(
        replicated, ["token", "tile"]
    )
    # Each hash bucket whose parities differ contains a shared token present in only one of the
    # two bags, which gives an upper bound on their overlap with no false negatives.
    left = col("profile")
    right = col("out.profile")
    hamming_distance = sum(
        bit_count(left["parities"][word].bitwiseXOR(right["parities"][word]))
        for word in range(_PARITY_WORDS)
    )
    max_overlap = (left["n_shared"] + right["n_shared"] - hamming_distance) / 2
    may_match = col("out.size") <= _max_match_size(col("size"), max_overlap, threshold)
    candidates = candidates.where(
        (col("out.leader") < col("leader"))
        & _passes_size_filter(col("out"))
        & may_match
    )
    return candidates.select(col("out.id").alias("a"), col("id").alias("b")).distinct()
