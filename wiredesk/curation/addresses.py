"""URL-based curation: variant detection, source inference and article identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, max_by, to_date, when

from wiredesk.functions.urls import (
    canonical_url,
    extract_host,
    strip_query_and_fragment,
)
from wiredesk.functions.values import digest
from wiredesk.operators.components import with_component_aggregates
from wiredesk.operators.reuse import checkpoint_reliably, with_column_evaluated_once
from wiredesk.operators.skew import salted_left_join, with_group_aggregates


def find_url_variants(articles: DataFrame) -> DataFrame:
    """Return web URLs that share a canonical form with another URL, with the variant count."""
    url_counts = articles.groupBy("url").agg(count("*").alias("table_rows"))
    canonical = with_column_evaluated_once(
        url_counts, "canonical_url", canonical_url(col("url"))
    )
    canonical = checkpoint_reliably(canonical.where(col("canonical_url").isNotNull()))
    variant_counts = with_group_aggregates(
        canonical, "canonical_url", ["url"], variants=(F.sum, lit(1))
    )
    return variant_counts.where(col("variants") > 1).select(
        "url", "canonical_url", "variants", "table_rows"
    )


def infer_sources_from_hosts(articles: DataFrame) -> DataFrame:
    """Infer a source for each URL with a null-source row by majority vote within its host.

    Each distinct (url, source) pair is one vote. If no source has an absolute majority, as on a
    portal that serves many sources, `filled_source` is null.
    """
    url_sources = (
        articles.where(col("url").isNotNull()).select("url", "source").distinct()
    )
    with_host = url_sources.withColumn("host", extract_host(col("url")))

    votes = with_host.where(col("source").isNotNull()).groupBy("host", "source").count()
    has_majority = 2 * F.max("count") > F.sum("count")
    host_sources = votes.groupBy("host").agg(
        F.sum("count").alias("host_votes"),
        when(has_majority, max_by("source", "count")).alias("filled_source"),
    )
    missing_source = with_host.where(col("source").isNull())
    inferred = salted_left_join(missing_source, host_sources, "host", ["url"]).fillna(
        {"host_votes": 0}
    )
    return inferred.select("url", "host", "host_votes", "filled_source")


def resolve_article_identities(articles: DataFrame) -> DataFrame:
    """Map each URL to its article, identified by the smallest URL in its connected component.

    Two URLs are linked if they differ only in query string or fragment, or if they have rows with
    the same source, title and publication date. Links are transitive, with no depth limit.
    """
    day = to_date("publishedat").cast("string").alias("day")
    rows = (
        articles.where(col("url").isNotNull())
        .select("url", "source", "title", day)
        .distinct()
    )
    is_complete = (
        col("source").isNotNull() & col("title").isNotNull() & col("day").isNotNull()
    )
    match_keys = array(
        digest(strip_query_and_fragment(col("url"))),
        when(is_complete, digest("source", "title", "day")),
    )
    nodes = checkpoint_reliably(
        rows.select("url", digest("url").alias("node"), match_keys.alias("traits"))
    )

    # Link URLs that share a match key to a single hub node instead of creating pairwise edges.
    node_keys = nodes.select("node", explode("traits").alias("trait")).dropna()
    hub_edges = with_group_aggregates(node_keys, "trait", ["node"], hub=(F.min, "node"))
    components = with_component_aggregates(
        nodes.select("url", "node").distinct(),
        hub_edges.select(col("node").alias("a"), col("hub").alias("b")),
        article_url=(F.min, "url"),
        group_urls=(F.sum, lit(1)),
    )
    return components.select("url", "article_url", "group_urls")
