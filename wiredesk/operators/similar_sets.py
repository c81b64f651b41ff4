"""Exact set-similarity join for word sets that are close in time.

Two sets are similar if their Jaccard similarity reaches a threshold. Candidates come from prefix
filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012): with words ordered from
rare to common, similar sets share two of their first few words, and so fall in the same *block*.

Nearly all blocks are tiny, and their members are compared pairwise. Where two words are so common
that their block is large, a third word splits it. A *hot block*, one that may still exceed a fixed
size, is not expanded into all its pairs:

1. Every member is compared with one pivot. Those that match are connected through it and need no
   comparison with each other. This resolves the typical hot block: near-duplicates of one text.
2. If few *unmatched* members remain, they are compared with the whole block in a tiled join.
3. If many remain, the short sets are connected through their shared subsets, which takes linear
   time. For longer sets the block is split again by *signatures*, at least one of which similar
   sets must share (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

The result therefore omits some links, but has the same connected components as the full set.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, count, takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    bit_count,
    bit_get,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wiredesk.functions.times import interval_literal
from wiredesk.operators.reuse import checkpoint_reliably, with_column_evaluated_once
from wiredesk.operators.skew import (
    SkewedKeys,
    explode_range,
    fits_broadcast,
    with_group_aggregates,
)
from wiredesk.operators.tiled_join import tiled_join

# Only this many of the most frequent words are ranked, which bounds the broadcast size. Any word
# order gives the same links; a good one gives fewer candidates.
_MAX_RANKED_WORDS = 200_000
# The low bits of a ranked word's hash hold its rank, so words of similar frequency spread evenly.
_RANK_MASK = (1 << _MAX_RANKED_WORDS.bit_length()) - 1
# Sets of this size and above are blocked by single words, as they have too many pairs of words.
_LARGE_SET_THRESHOLD = 100
# A set is *short* if at most this many of its subsets are large enough to be similar to it.
_SUBSETS_OF_SHORT_SET = 1_200
# Words are partitioned into parts, and each part into groups. If two sets differ in at most this
# many words of a part, at most that many of its groups differ and the rest are identical.
_PART_DIFFERENCES, _GROUPS = 5, 10
# The only fields of a set that are carried into its blocks.
_MEMBER_FIELDS = ("first", "node", "last", "size", "sketch")


@dataclass(frozen=True)
class SetSimilarityJoiner:
    """Finds links among rows of `node`, `words`, `slot`, `first` and `last`.

    A row represents all occurrences of one word set in one time slot of length `reach`, the
    earliest at `first` and the latest at `last`. Rows are linked if their sets are similar and some
    of their occurrences are at most `reach` apart. Words must not contain spaces.
    """

    threshold: Fraction
    reach: timedelta
    # The size above which a block is hot, and the most unmatched members to compare by brute force.
    crowded_above: int = 100
    mixed_above: int = 1_000

    def links(self, sets: DataFrame) -> DataFrame:
        """Return links (`a`, `b`) between nodes. `sets` is read several times, so checkpoint it."""
        profiles = checkpoint_reliably(_build_set_signatures(sets))
        members = profiles.select("*", inline(self._prefixes()))
        common_prefixes = self._crowded_prefixes(members)
        if common_prefixes.isEmpty():
            return _restore_node_names(
                self._verified(self._pairs_in_small_blocks(members), profiles)
            )

        refined = checkpoint_reliably(
            self._with_third_words(members.join(common_prefixes, "prefix", "semi"))
        )
        hot_prefixes = self._crowded_prefixes(refined)
        unrefined = members.join(common_prefixes, "prefix", "anti").select(
            *refined.columns
        )
        small_block_pairs = self._pairs_in_small_blocks(
            unrefined.unionByName(refined.join(hot_prefixes, "prefix", "anti"))
        )
        if hot_prefixes.isEmpty():
            return _restore_node_names(self._verified(small_block_pairs, profiles))

        hot_blocks = _assign_time_bands(refined.join(hot_prefixes, "prefix", "semi"))
        hot_blocks = checkpoint_reliably(
            hot_blocks.select(xxhash64("prefix", "band").alias("block"), "x")
        )
        nodes = _broadcast_if_small(hot_blocks.select("x.node").distinct())
        hot_block_profiles = checkpoint_reliably(profiles.join(nodes, "node", "semi"))
        hot_block_links = self._links_in_crowds(hot_blocks, hot_block_profiles)
        return _restore_node_names(
            self._verified(small_block_pairs, profiles).unionAll(hot_block_links)
        )

    def _prefixes(self) -> Column:
        """Build a set's `prefix` keys. For a word pair, `place` is the second word's 0-based index."""

        def make_entry(prefix: Column, pos: Column) -> Column:
            return struct(prefix.alias("prefix"), pos.cast("int").alias("place"))

        size = col("size")
        max_missing = self._spare(col("size"))
        pairs = transform(
            F.slice("tokens", 1, max_missing + 2),
            lambda second, pos: transform(
                F.slice("tokens", 1, pos),
                lambda first: make_entry(xxhash64(first, second), pos),
            ),
        )
        singles = transform(
            F.slice("tokens", 1, max_missing + 1),
            lambda token: make_entry(token, lit(None)),
        )
        use_single_words = (size == 1) | (
            size >= math.floor(_LARGE_SET_THRESHOLD * self.threshold)
        )
        return concat(
            when(size < _LARGE_SET_THRESHOLD, flatten(pairs)).otherwise(array()),
            when(use_single_words, singles).otherwise(array()),
        )

    def _crowded_prefixes(self, members: DataFrame) -> DataFrame:
        """Find prefixes that may have a hot block: one of its two slots exceeds half the limit."""
        slot_counts = members.groupBy("prefix", "slot").count()
        hot_slots = slot_counts.where(2 * col("count") > self.crowded_above)
        return _broadcast_if_small(hot_slots.select("prefix").distinct())

    def _with_third_words(self, members: DataFrame) -> DataFrame:
        """Extend the prefixes of short sets with each word that a similar set may share next.

        A set also keeps its original prefix if it may share fewer than three words with a similar
        set, or if either of them may be long, as long sets have too many triples of words.
        """
        size = col("size")
        max_missing = self._spare(col("size"))
        pos = col("place")
        max_short_size = self._largest_short_set()
        third_tokens = F.slice("tokens", pos + 2, max_missing + 2 - pos)
        extended = transform(third_tokens, lambda token: xxhash64("prefix", token))
        may_be_long = size >= math.ceil((max_short_size + 1) * self.threshold)
        keep_original = pos.isNull() | (size - max_missing < 3) | may_be_long
        prefixes = concat(
            when(pos.isNotNull() & (size <= max_short_size), extended).otherwise(
                array()
            ),
            when(keep_original, array("prefix")).otherwise(array()),
        )
        return members.select(
            explode(prefixes).alias("prefix"), "slot", *_MEMBER_FIELDS
        )

    def _pairs_in_small_blocks(self, members: DataFrame) -> DataFrame:
        """Pair each block member with candidates in the same or previous slot, in one shuffle."""
        block_window = Window.partitionBy("prefix").orderBy("slot").rangeBetween(-1, 0)
        candidates = collect_list(struct("slot", *_MEMBER_FIELDS)).over(block_window)
        df = members.select("prefix", "slot", *_MEMBER_FIELDS).withColumn(
            "partners", candidates
        )
        pairs = df.select(
            struct("slot", *_MEMBER_FIELDS).alias("x"), explode("partners").alias("y")
        )
        in_canonical_order = (col("y.slot") < col("x.slot")) | (
            col("x.node") < col("y.node")
        )
        return self._plausible(pairs.where(in_canonical_order))

    def _links_in_crowds(self, hot_blocks: DataFrame, profiles: DataFrame) -> DataFrame:
        # The pivot is the earliest member of the band's own slot, so a member of the previous slot
        # that is more than `reach` before it cannot match any member of that slot.
        pivot_agg = F.min, when(col("x.at_home"), col("x"))
        with_pivot = with_group_aggregates(hot_blocks, "block", ["x.node"], y=pivot_agg)
        with_pivot = checkpoint_reliably(
            with_pivot.where(self._in_reach() & (col("x") != col("y")))
        )
        pivot_links = checkpoint_reliably(
            self._verified(self._plausible(with_pivot), profiles, has_hubs=True)
        )

        matches_pivot = (col("x.node") == col("a")) & (col("y.node") == col("b"))
        unmatched = checkpoint_reliably(
            with_pivot.join(pivot_links, matches_pivot, "anti").select("block", "x")
        )
        mixed_blocks = _find_hot_keys(unmatched, "block", self.mixed_above)
        all_members = with_pivot.select("block", col("x").alias("y"))

        brute_force_pairs = tiled_join(
            unmatched.join(mixed_blocks, "block", "anti"), all_members, "block"
        )
        candidates = self._plausible(brute_force_pairs)
        if not mixed_blocks.isEmpty():
            mixed_members = all_members.join(mixed_blocks, "block", "semi")
            mixed_profiles = profiles.join(
                mixed_members.select("y.node"), "node", "semi"
            )
            mixed_unmatched = unmatched.join(mixed_blocks, "block", "semi")
            long_set_pairs = self._plausible(
                self._pairs_of_long_sets(mixed_unmatched, mixed_members, mixed_profiles)
            )
            candidates = candidates.unionAll(
                self._stars_of_short_sets(mixed_profiles)
            ).unionAll(long_set_pairs)
        return pivot_links.unionAll(self._verified(candidates, profiles, has_hubs=True))

    def _pairs_of_long_sets(
        self, unmatched: DataFrame, all_members: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Return the member pairs (`x`, `y`) that share both a block and a signature."""
        min_size = math.ceil((self._largest_short_set() + 1) * self.threshold)
        signatures = checkpoint_reliably(
            self._signatures(profiles.where(col("size") >= min_size))
        )
        shared = signatures.join(
            _find_hot_keys(signatures, "signature", 1), "signature", "semi"
        )
        signature_set = collect_set(struct("signature", "is_own")).alias("signatures")
        shared = checkpoint_reliably(shared.groupBy("node").agg(signature_set))

        def add_join_key(members: DataFrame, side: str, y_is_own: Column) -> DataFrame:
            df = members.join(shared, col(side)["node"] == col("node"))
            df = df.select(side, "block", inline("signatures")).withColumn(
                "role", y_is_own
            )
            return df.select(xxhash64("block", "signature", "role").alias("cell"), side)

        # Two sets need not join on a signature that both generated only to match larger sets.
        allowed_roles = explode(array_distinct(array(lit(True), ~col("is_own"))))
        sides = add_join_key(unmatched, "x", allowed_roles), add_join_key(
            all_members, "y", col("is_own")
        )
        return tiled_join(*sides, "cell")

    def _signatures(self, profiles: DataFrame) -> DataFrame:
        """Generate a `signature` per `node` for each combination of groups a similar set may share.

        The larger set of a pair determines the number of parts, so that some part has few
        differences. `is_own` is true if a signature uses the part count for the set's own size.
        """

        def log2_num_parts(size: Column) -> Column:
            max_diff_ratio = 2 * (1 - self.threshold) / (1 + self.threshold)
            max_diffs = floor(
                size * max_diff_ratio.numerator / max_diff_ratio.denominator
            )
            return ceil(log2(floor(max_diffs / (_PART_DIFFERENCES + 1)) + 1)).cast(
                "int"
            )

        max_match_size = floor(
            col("size") * self.threshold.denominator / self.threshold.numerator
        )
        exponents = explode(
            sequence(log2_num_parts(col("size")), log2_num_parts(max_match_size))
        )
        df = profiles.select("node", "size", "tokens", exponents.alias("doublings"))
        df = df.withColumn("parts", expr("shiftleft(1, doublings)"))
        df = df.withColumn("part", explode_range(col("parts")))

        def hash_group(group: Column) -> Column:
            group_id = col("part") * _GROUPS + group
            num_groups = col("parts") * _GROUPS
            group_tokens = F.filter(
                "tokens",
                lambda token: token.bitwiseAND(_RANK_MASK) % num_groups == group_id,
            )
            return xxhash64(group_id, num_groups, group_tokens)

        df = with_column_evaluated_once(
            df, "groups", transform(lit(list(range(_GROUPS))), hash_group)
        )
        group_combos = combinations(range(_GROUPS), _GROUPS - _PART_DIFFERENCES)
        masks = lit(
            np.array([sum(1 << group for group in combo) for combo in group_combos])
        )
        selected_groups = F.filter(
            "groups", lambda _, group: bit_get("mask", group) == 1
        )
        is_own = (col("doublings") == log2_num_parts(col("size"))).alias("is_own")
        df = df.withColumn("mask", explode(masks))
        return df.select("node", xxhash64(selected_groups).alias("signature"), is_own)

    def _stars_of_short_sets(self, profiles: DataFrame) -> DataFrame:
        """Pair each short set with a few hub sets for every subset that it shares.

        Two sets are similar if and only if dropping few enough words from each leaves the same
        subset. Among the sets that yield a subset by dropping equally many words, one is at least
        as close in time to any match as the others are, so linking to these hubs is sufficient.
        """
        max_short_size = self._largest_short_set()
        max_dropped = math.floor(max_short_size * (1 - self.threshold))
        subsets = _assign_time_bands(
            self._subsets(profiles.where(col("size") <= max_short_size), max_dropped)
        )
        subsets = subsets.select(
            xxhash64("mix", "band").alias("hash"), "remix", "dropped", "x"
        )
        shared = checkpoint_reliably(
            subsets.join(_find_hot_keys(subsets, "hash", 1), "hash", "semi")
        )

        hub_aggs = {}
        for num_dropped in range(max_dropped + 1):
            has_drop_count = col("dropped") == num_dropped
            in_own_slot = col("x.at_home")
            hub_aggs[f"home_{num_dropped}"] = F.min, when(
                has_drop_count & in_own_slot, struct("x.first", "x")
            )
            hub_aggs[f"guest_{num_dropped}"] = F.max, when(
                has_drop_count & ~in_own_slot, struct("x.last", "x")
            )
        keyed = shared.withColumn("subset", struct("hash", "remix"))
        with_hubs = with_group_aggregates(keyed, "subset", ["x.node"], **hub_aggs)
        hubs = array(*(col(name)["x"] for name in hub_aggs))
        return self._plausible(with_hubs.select("x", explode(hubs).alias("y")))

    def _subsets(self, profiles: DataFrame, max_dropped: int) -> DataFrame:
        """Return one row per subset similar to its set, keyed by two independent 64-bit checksums."""

        def xor_tokens(hash_func: Callable[[Column], Column]) -> Column:
            initial = lit(0).cast("long")
            return aggregate(
                "tokens", initial, lambda acc, token: acc.bitwiseXOR(hash_func(token))
            )

        df = profiles.withColumns(
            {
                "mix": xor_tokens(lambda token: token),
                "remix": xor_tokens(xxhash64),
                "dropped": lit(0),
                "place": col("size"),
            }
        )
        for _ in range(max_dropped):
            # Words are dropped from right to left; a `place` of -1 means stop dropping.
            can_drop = (col("dropped") < self._spare(col("size"))) & (col("place") > 0)
            positions = sequence(
                lit(-1), when(can_drop, col("place") - 1).otherwise(-1)
            )
            token, should_drop = get("tokens", "place"), col("place") >= 0
            df = df.withColumn("place", explode(positions)).withColumns(
                {
                    "mix": col("mix").bitwiseXOR(when(should_drop, token).otherwise(0)),
                    "remix": col("remix").bitwiseXOR(
                        when(should_drop, xxhash64(token)).otherwise(0)
                    ),
                    "dropped": col("dropped") + should_drop.cast("int"),
                }
            )
        return df

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Keep the member pairs (`x`, `y`) that are close in time and could be similar."""
        # Each bit in which the sketches differ implies a word that only one of the sets has.
        hamming_distance = bit_count(col("x.sketch").bitwiseXOR(col("y.sketch")))
        max_ratio = (1 - self.threshold) / (1 + self.threshold)
        total_size = col("x.size") + col("y.size")
        is_candidate = (
            hamming_distance * max_ratio.denominator <= total_size * max_ratio.numerator
        ) & self._in_reach()
        return pairs.where(is_candidate).select(
            col("x.node").alias("a"), col("y.node").alias("b")
        )

    def _verified(
        self, pairs: DataFrame, profiles: DataFrame, has_hubs: bool = False
    ) -> DataFrame:
        pairs = pairs.where(col("a") != col("b")).distinct()
        if has_hubs:
            pairs = checkpoint_reliably(pairs)
            endpoints = pairs.select(explode(array("a", "b")).alias("node"))
            skewed_keys = SkewedKeys(
                endpoints.groupBy("node").agg(F.count("*").alias("members")), "node"
            )
        for side, other_side in ("ab", "ba"):
            words = profiles.select("node", "name", "text").toDF(
                side, f"{side}_name", f"{side}_text"
            )
            pairs = (
                skewed_keys.join(pairs, words, side, [other_side])
                if has_hubs
                else pairs.join(words, side)
            )
        a_words = split("a_text", " ")
        b_words = split("b_text", " ")
        overlap = F.size(array_intersect(a_words, b_words))
        total_size = F.size(a_words) + F.size(b_words)
        min_ratio = self.threshold / (1 + self.threshold)
        is_similar = overlap * min_ratio.denominator >= total_size * min_ratio.numerator
        return pairs.where(is_similar).select("a", "b", "a_name", "b_name")

    def _in_reach(self) -> Column:
        time_gap = greatest(
            col("x.first") - col("y.last"), col("y.first") - col("x.last")
        )
        return time_gap <= interval_literal(self.reach)

    def _spare(self, size: Column) -> Column:
        """Return the maximum number of a set's words that can be missing from a similar set."""
        missing_ratio = 1 - self.threshold
        return floor(size * missing_ratio.numerator / missing_ratio.denominator).cast(
            "int"
        )

    def _largest_short_set(self) -> int:
        def is_short(size: int) -> bool:
            max_missing = math.floor(size * (1 - self.threshold))
            num_subsets = sum(
                math.comb(size, num_dropped) for num_dropped in range(max_missing + 1)
            )
            return size < _LARGE_SET_THRESHOLD and num_subsets <= _SUBSETS_OF_SHORT_SET

        return max(takewhile(is_short, count(1)))


def _build_set_signatures(sets: DataFrame) -> DataFrame:
    """Replace `words` with their `text`, hashes (rarest first), count and a 64-bit sketch.

    `node` is renamed to `name` and replaced with a numeric ID that is cheaper to shuffle. The IDs
    are stable only once the result is checkpointed.
    """
    hashes = transform("words", lambda word: xxhash64(word))
    counts = sets.select(explode(hashes).alias("token")).groupBy("token").count()
    top_tokens = (
        counts.orderBy(desc("count"), "token").limit(_MAX_RANKED_WORDS).collect()
    )
    rank_index = sets.sparkSession.sparkContext.broadcast(
        pd.Index([row.token for row in top_tokens], dtype=np.int64)
    )

    @arrow_udf("STRUCT<tokens ARRAY<LONG>, sketch LONG>")
    def build_profile(token_lists: pa.Array) -> pa.Array:
        tokens = token_lists.flatten().to_numpy()
        row_indices = token_lists.value_parent_indices().to_numpy()
        ranks = rank_index.value.get_indexer(tokens) + 1
        order = np.lexsort((tokens, -ranks, ranks > 0, row_indices))
        tokens = np.where(ranks > 0, (tokens & ~_RANK_MASK) + ranks, tokens)
        sketches = np.zeros(len(token_lists), np.int64)
        np.bitwise_or.at(sketches, row_indices, 1 << (tokens & 63))
        offsets = np.searchsorted(row_indices, np.arange(len(token_lists) + 1)).astype(
            np.int32
        )
        sorted_tokens = pa.ListArray.from_arrays(offsets, tokens[order])
        return pa.StructArray.from_arrays(
            [sorted_tokens, pa.array(sketches)], ["tokens", "sketch"]
        )

    return sets.withColumn("profile", build_profile(hashes)).select(
        col("node").alias("name"),
        monotonically_increasing_id().alias("node"),
        array_join("words", " ").alias("text"),
        F.size("words").alias("size"),
        *("slot", "first", "last", "profile.*"),
    )


def _restore_node_names(links: DataFrame) -> DataFrame:
    return links.select("a_name", "b_name").toDF("a", "b")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Checkpoint the join keys and broadcast them if they fit, to avoid shuffling the other side."""
    keys = checkpoint_reliably(keys)
    return broadcast(keys) if fits_broadcast(keys) else keys


def _assign_time_bands(df: DataFrame) -> DataFrame:
    """Emit each row as a member `x` of its own slot's band (`at_home`) and of the next band."""
    banded = df.withColumn("band", explode(array("slot", col("slot") + 1)))
    in_own_slot = (col("band") == col("slot")).alias("at_home")
    return banded.withColumn("x", struct(*_MEMBER_FIELDS, in_own_slot))


def _find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the keys that have more than `threshold` rows."""
    return checkpoint_reliably(
        df.groupBy(key).count().where(col("count") > threshold).select(key)
    )
