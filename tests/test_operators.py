"""Tests that skew-aware operators return the same results as their naive equivalents."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, spark_partition_id

from tests import by_hand
from tests.building import START_TIME, make_df
from tests.comparing import to_multiset
from wiredesk.analytics.stories import STORY_LINKER, cluster_titles
from wiredesk.operators import ordered, skew
from wiredesk.operators.components import connected_components
from wiredesk.operators.page_rank import page_rank
from wiredesk.operators.similar_sets import SetSimilarityJoiner
from wiredesk.operators.tiled_join import tiled_join

SCHEMA = "key STRING, place INT, value INT"


def generate_skewed_rows(num_rows=300):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 5 + [f"k{n}" for n in range(20)]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(9)]))
        for position in range(num_rows)
    ]


def max_group_fraction(df, group_col) -> float:
    sizes = [row["count"] for row in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_aggregates_span_range_slices(spark, many_tasks):
    rows = generate_skewed_rows()
    sliced_df = ordered.assign_range_slices(
        make_df(spark, SCHEMA, rows), ["key"], ["place"]
    )
    assert max_group_fraction(sliced_df.where("key = 'hot'"), ordered.SLICE) < 0.4

    result_df = ordered.with_running_aggregates(
        sliced_df,
        ["key"],
        ["place"],
        spent=ordered.agg_preceding(F.sum, "value"),
        least_later=ordered.agg_following(F.min, "value"),
        greatest=ordered.agg_group(F.max, "value"),
    )

    def compute_expected_row(key, position, value):
        group = {
            pos: number
            for row_key, pos, number in rows
            if row_key == key and number is not None
        }
        preceding = [number for pos, number in group.items() if pos < position]
        following = [number for pos, number in group.items() if pos > position]
        return (
            key,
            position,
            value,
            sum(preceding),
            min(following, default=None),
            max(group.values(), default=None),
        )

    assert to_multiset(result_df.drop(ordered.SLICE)) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_histogram_quantiles_are_exact(spark, many_tasks):
    rows = [(key, value, weight or 0) for key, value, weight in generate_skewed_rows()]
    quantiles_df = ordered.with_exact_quantiles(
        make_df(spark, SCHEMA, rows),
        "key",
        "place",
        "value",
        {"p95": Fraction(95, 100)},
    )
    for key, p95 in quantiles_df.groupBy("key").agg(F.max("p95")).collect():
        values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        assert p95 == values[math.ceil(Fraction(95, 100) * len(values)) - 1]


def test_group_aggregates_are_added_to_every_row(spark, many_tasks):
    rows = [row for row in generate_skewed_rows() if row[0]]
    key_counts = Counter(key for key, _, _ in rows)
    result_df = skew.with_group_aggregates(
        make_df(spark, SCHEMA, rows), "key", ["place"], size=(F.sum, lit(1))
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, key_counts[row[0]]) for row in rows
    )


def test_broadcast_and_salted_joins_return_same_rows(spark, many_tasks):
    rows = generate_skewed_rows()
    names = {"hot": "Hot", "k1": None, "unused": "Unused"}
    fact_df = make_df(spark, SCHEMA, rows)
    lookup_df = make_df(spark, "key STRING, name STRING", names.items())
    expected = to_multiset((*row, names.get(row[0])) for row in rows)

    assert skew.fits_broadcast(lookup_df) and not skew.fits_broadcast(lookup_df, 10)
    assert (
        to_multiset(skew.join_dimension(fact_df, lookup_df, "key", "left", ["place"]))
        == expected
    )
    assert (
        to_multiset(
            skew.join_dimension(
                fact_df, lookup_df, "key", "left", ["place"], limit_bytes=10
            )
        )
        == expected
    )
    assert (
        to_multiset(skew.salted_left_join(fact_df, lookup_df, "key", ["place"]))
        == expected
    )


def test_join_key_counts_splits_only_hot_keys(spark, many_tasks):
    rows = [row for row in generate_skewed_rows(4_000) if row[0]]
    key_counts = Counter(key for key, _, _ in rows)
    fact_df = make_df(spark, SCHEMA, rows)
    counts_df = make_df(spark, "key STRING, members BIGINT", key_counts.items())
    joined_df = skew.join_key_counts(fact_df, counts_df, "key", ["place"])
    assert to_multiset(joined_df) == to_multiset(
        (*row, key_counts[row[0]]) for row in rows
    )
    assert (
        max_group_fraction(joined_df.where("key = 'hot'"), spark_partition_id()) < 0.35
    )
    assert max_group_fraction(joined_df.where("key = 'k1'"), spark_partition_id()) == 1


@pytest.mark.parametrize("left_copies", [1, 40])
def test_tiled_join_spreads_duplicate_rows_across_partitions(spark, left_copies):
    left_df = make_df(
        spark,
        "key STRING, hash INT",
        [(None, 1)] * left_copies + [("calm", 2)] + [("alone", 3)] * 99,
    )
    right_df = make_df(
        spark, "key STRING, count INT", [(None, 4)] * 2_003 + [("calm", 5)]
    )
    joined_df = tiled_join(left_df, right_df, "key", rows_per_tile=50)
    assert to_multiset(joined_df) == {
        (None, 1, 4): left_copies * 2_003,
        ("calm", 2, 5): 1,
    }
    assert max_group_fraction(joined_df, spark_partition_id()) < 0.3


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(501, 600)]
        + [(700, 701), (701, 700)]
    )
    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", [*edges, (800, 800)])
    )
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in members) == [
        list(range(151)),
        list(range(500, 600)),
        [700, 701],
    ]


def test_page_rank_matches_stationary_distribution(spark):
    weights = {(n, n // 3): 1 + n % 4 for n in range(3, 14)} | {
        (n, 0): 1 for n in range(3, 14)
    }
    weights |= {(0, 1): 1, (0, 2): 30, (1, 0): 1, (1, 2): 40}
    nodes = range(16)
    edges_df = make_df(
        spark,
        "src INT, dst INT, weight INT",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = page_rank(make_df(spark, "node INT", zip(nodes)), edges_df)
    assert dict(ranks_df.collect()) == pytest.approx(
        by_hand.page_rank(nodes, weights), rel=1e-8
    )


def generate_near_duplicate_titles(seed: int) -> list[tuple]:
    """Generate near-duplicate titles of varied length, many close to the similarity threshold."""
    rng = random.Random(seed)
    rows = []
    for length in (1, 2, 4, 5, 9, 10, 15, 17, 19, 20, 24, 40, 81, 99, 110):
        base_words = [f"w{length}x{n}" for n in range(length)]
        extra_words = [f"extra{n}" for n in range(length // 4 + 3)]
        for _ in range(14):
            edit_limit = length // 6 + 2
            sampled_words = rng.sample(
                base_words, max(1, length - rng.randrange(edit_limit))
            )
            title = " ".join(
                sampled_words + rng.sample(extra_words, rng.randrange(edit_limit))
            ) + rng.choice(["", "!"])
            published_at = START_TIME + timedelta(
                hours=24 * rng.randrange(9), microseconds=rng.choice([0, 0, 1])
            )
            rows.append((title, None, published_at, None))
    return rows


@pytest.mark.parametrize("limits", [(1, 0), (1, 1_000), (2, 2), (1_000, 0)])
def test_story_clusters_match_brute_force(spark, limits):
    rows = generate_near_duplicate_titles(seed=sum(limits))
    joiner = SetSimilarityJoiner(STORY_LINKER.threshold, STORY_LINKER.reach, *limits)
    assert to_multiset(
        cluster_titles(make_df(spark, "news_articles", rows), joiner)
    ) == to_multiset(by_hand.brute_force_story_clusters(rows))


def test_long_templated_titles_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_pairs_fn = SetSimilarityJoiner._pairs_of_long_sets

    def spy_on_pairs(*args):
        pairs_df = original_pairs_fn(*args)
        pair_counts.append(pairs_df.where("x.node != y.node").count())
        return pairs_df

    monkeypatch.setattr(SetSimilarityJoiner, "_pairs_of_long_sets", spy_on_pairs)
    rng = random.Random(1)
    words = [f"w{n}" for n in range(44)]
    rows = [
        (" ".join(rng.sample(words, 22)), None, START_TIME, None) for _ in range(2_000)
    ]
    joiner = SetSimilarityJoiner(STORY_LINKER.threshold, STORY_LINKER.reach, 50, 50)
    cluster_titles(make_df(spark, "news_articles", rows), joiner)
    assert 0 < pair_counts[0] < 10 * len(rows)


def test_titles_sharing_only_two_rare_words_do_not_form_hot_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        SetSimilarityJoiner, "_links_in_crowds", lambda *_: pytest.fail("found a crowd")
    )
    rng = random.Random(1)
    words = [f"w{n}" for n in range(60)]
    # Raise the document frequency of the other words using titles published far apart in time.
    rows = [
        (" ".join(words) + "!" * n, None, START_TIME - timedelta(days=9 * n), None)
        for n in range(1, 99)
    ]
    for _ in range(40):
        title = " ".join(["port", "strike", *rng.sample(words, 2)])
        rows.append((title, None, START_TIME, None))
    rows.append((f"{title} ends", None, START_TIME, None))
    joiner = SetSimilarityJoiner(
        STORY_LINKER.threshold, STORY_LINKER.reach, crowded_above=20
    )
    clusters_df = cluster_titles(make_df(spark, "news_articles", rows), joiner)
    assert to_multiset(clusters_df) == to_multiset(
        by_hand.brute_force_story_clusters(rows)
    )
