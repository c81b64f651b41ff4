"""Naive Python reference implementations used to validate the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np


def json_object(text):
    """Parse the text into a dict, or return None unless it is exactly one JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def to_json_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def poll_articles(body):
    """Return the flattened articles of a response body, or None if it is malformed."""
    response = json_object(body)
    articles = None if response is None else response.get("articles", [])
    if not isinstance(articles, list):
        return None
    if not all(
        isinstance(a, dict) and isinstance(a.get("source", {}), dict) for a in articles
    ):
        return None
    flattened = [a | {"source": a.get("source", {}).get("name")} for a in articles]
    return [
        tuple(
            to_json_text(a.get(key))
            for key in ("title", "source", "publishedAt", "url")
        )
        for a in flattened
    ]


def words(title):
    return re.findall(r"[^\W_]+", (title or "").lower())


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def brute_force_story_clusters(articles) -> list[tuple]:
    """Cluster titles into stories by comparing all pairs."""
    first_seen = {}
    for title, _, published_at, _ in articles:
        if published_at and words(title):
            first_seen[title] = min(published_at, first_seen.get(title, published_at))
    word_sets = {title: set(words(title)) for title in first_seen}
    edges = (
        (a, b)
        for a, b in combinations(first_seen, 2)
        if abs(first_seen[a] - first_seen[b]) <= timedelta(hours=48)
        and 5 * len(word_sets[a] & word_sets[b]) >= 4 * len(word_sets[a] | word_sets[b])
    )
    return [
        (
            title,
            first_seen[title],
            min(cluster, key=lambda member: (first_seen[member], member)),
            len(cluster),
        )
        for title, cluster in groups(first_seen, edges).items()
    ]


def page_rank(nodes, weights: dict) -> dict:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(node_index)
    return dict(zip(node_index, np.linalg.matrix_power(transitions, 512)[0]))


def build_follow_graph(articles) -> tuple[set, Counter]:
    """Return the sources and the number of republished headlines per (follower, leader) edge."""
    first_seen_by_headline = defaultdict(dict)
    for title, source, published_at, _ in articles:
        if source is not None and published_at and words(title):
            first_seen = first_seen_by_headline[tuple(words(title))]
            first_seen[source] = min(published_at, first_seen.get(source, published_at))
    weights = Counter()
    for first_seen in first_seen_by_headline.values():
        start, leader = min(
            (published_at, source) for source, published_at in first_seen.items()
        )
        followers = (
            s
            for s, published_at in first_seen.items()
            if published_at - start <= timedelta(hours=48)
        )
        weights.update((source, leader) for source in followers if source != leader)
    return {
        source
        for first_seen in first_seen_by_headline.values()
        for source in first_seen
    }, weights
