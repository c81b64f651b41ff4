"""Exact and near-duplicate document detection with BagMinHash.

Each document is represented as a bag (multiset) of shingles: n-grams of lowercase,
whitespace-delimited words. Two documents share an edge if the weighted Jaccard similarity of their
bags meets a threshold. Each connected component is a duplicate class.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    max_by,
    struct,
    to_json,
    when,
)

from wiredesk.llm import bag_minhash, overlap
from wiredesk.llm.batches import apply_text_udf
from wiredesk.llm.ragged import Ragged, concat_ranges
from wiredesk.llm.words import ngrams, scramble, tokenize_whitespace
from wiredesk.operators.components import connected_components
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import fits_broadcast, join_key_counts

_ROWS_PER_BAND = 4
_MIN_SHARED_BANDS = 2
_SKETCH_SCHEMA = "digest BINARY, bands ARRAY<BIGINT>"
_SKETCH_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    `miss_rate` is the LSH false negative rate for a pair exactly at the threshold; it drops sharply
    at higher similarity. Buckets with more than `crowd_size` texts use
    `overlap.find_similarity_edges` instead of pairwise comparison, which affects cost but not recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    crowd_size: int = 6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.miss_rate > 0):
            raise ValueError(
                "threshold must be above 0 and at most 1, and miss_rate above 0"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that keeps the false negative rate within `miss_rate`."""
        match_prob = self.threshold**_ROWS_PER_BAND
        num_bands = _MIN_SHARED_BANDS
        while self.miss_rate < sum(
            math.comb(num_bands, num_shared)
            * match_prob**num_shared
            * (1 - match_prob) ** (num_bands - num_shared)
            for num_shared in range(_MIN_SHARED_BANDS)
        ):
            num_bands += 1
        return num_bands

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute the shingle bag digest and LSH band keys for each text."""
        shingles, counts = self._shingles(texts).counted()
        weighted_hashes = Ragged(scramble(shingles.values, counts), shingles.offsets)
        digests = pa.array(
            [hashlib.sha256(row).digest()[:16] for row in weighted_hashes.rows()]
        )
        num_bands = self.bands
        signatures = bag_minhash.compute_signatures(
            shingles, counts, num_bands * _ROWS_PER_BAND
        )
        band_keys = bag_minhash.compute_band_keys(signatures, num_bands).view(np.int64)
        band_keys = Ragged(
            band_keys.ravel(), num_bands * np.arange(len(texts) + 1)
        ).to_lists()
        return pa.StructArray.from_arrays([digests, band_keys], ["digest", "bands"])

    def tokens(self, texts: pa.Array) -> pa.Array:
        """Encode each text's shingle bag as a set, with a distinct hash for every occurrence."""
        shingles = self._shingles(texts)
        distinct_shingles, counts = shingles.counted()
        tokens = scramble(
            np.repeat(distinct_shingles.values, counts), concat_ranges(0, counts)
        )
        return Ragged(tokens.view(np.int64), shingles.offsets).to_lists()

    def _shingles(self, texts: pa.Array) -> Ragged:
        return ngrams(tokenize_whitespace(texts), self.shingle_words, keep_short=True)


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest ID in its class) and `is_duplicate` for each row.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts form one class.
    Rows that share an ID are reported separately but treated as one graph node. Rows with a null ID
    are not compared: `class_id` is null and `is_duplicate` is false. Other columns are ignored.
    """
    sketch_col = apply_text_udf(
        docs.sparkSession, config.sketches, _SKETCH_SCHEMA, _SKETCH_SLICE_BYTES
    )
    sketches = docs.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = stored(sketches, "sketches")
    sketches_with_id = sketches.where("doc_id IS NOT NULL")
    # Deduplicate identical bags, keeping one representative document for each.
    representatives = sketches_with_id.groupBy("digest").agg(
        F.min("doc_id").alias("id"),
        count("*").alias("members"),
        first("bands").alias("bands"),
    )
    representatives = stored(representatives, "originals")

    components = connected_components(
        _find_verified_edges(docs, representatives, config)
    )
    classes = components.groupBy("component").agg(
        F.min("node").alias("class_id"), count("*").alias("members")
    )
    node_classes = join_key_counts(
        components, stored(classes, "classes"), "component", ["node"]
    )
    node_classes = node_classes.select(col("node").alias("id"), "class_id")
    digest_classes = representatives.join(node_classes, "id", "left").where(
        "members > 1 OR class_id IS NOT NULL"
    )
    digest_classes = digest_classes.select(
        "digest", "members", coalesce("class_id", "id").alias("class_id")
    )
    doc_classes = join_key_counts(
        sketches, stored(digest_classes, "copies"), "digest", ["doc_id"], "left"
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
    is_duplicate = ~class_id.eqNullSafe(col("doc_id"))
    return doc_classes.select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each duplicate class, preserving all columns.

    If several rows share that ID, keep the one whose text sorts last. Rows with a null ID are kept.
    """
    classes = assign_duplicate_classes(docs, config).where("doc_id IS NOT NULL")
    duplicate_stats = classes.groupBy("doc_id").agg(
        bool_and("is_duplicate").alias("goes"), count("*").alias("n_rows")
    )
    duplicate_stats = stored(duplicate_stats.where("goes OR n_rows > 1"), "verdicts")
    if fits_broadcast(duplicate_stats):
        duplicate_stats = broadcast(duplicate_stats)
    join_condition = docs["doc_id"] == duplicate_stats["doc_id"]
    unique_docs = docs.join(duplicate_stats, join_condition, "left_anti")
    repeated_ids = duplicate_stats.where("NOT goes")
    if repeated_ids.isEmpty():
        return unique_docs
    preferred_row = max_by(struct("*"), struct("text", to_json(struct("*")))).alias(
        "row"
    )
    repeated_docs = docs.join(repeated_ids, join_condition, "left_semi")
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(preferred_row).select("row.*")
    )


def _find_verified_edges(
    docs: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) between representative documents that share LSH buckets."""
    memberships = representatives.select("id", explode("bands").alias("bucket"))
    bucket_sizes = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where("members > 1")
    )
    memberships = join_key_counts(
        memberships, stored(bucket_sizes, "buckets"), "bucket", ["id"]
    )
    is_large_bucket = col("members") > config.crowd_size
    memberships = stored(
        memberships.select("bucket", "id", is_large_bucket.alias("crowded")), "placed"
    )

    is_candidate = (count("*") >= _MIN_SHARED_BANDS).alias("may_link")
    candidates = memberships.groupBy("id").agg(
        bool_or("crowded").alias("crowded"), is_candidate
    )
    candidates = stored(candidates.where("may_link").drop("may_link"), "wanted")
    if fits_broadcast(candidates):
        candidates = broadcast(candidates)
    candidate_texts = (
        docs.select(col("doc_id").alias("id"), "text").join(candidates, "id").distinct()
    )
    tokens = apply_text_udf(docs.sparkSession, config.tokens, "ARRAY<BIGINT>")
    bags = stored(
        candidate_texts.select("id", "crowded", tokens.alias("tokens")), "bags"
    )

    small_buckets = (
        memberships.where("NOT crowded")
        .groupBy("bucket")
        .agg(collect_list("id").alias("ids"))
    )
    pairs = small_buckets.select(explode("ids").alias("a"), "ids").select(
        "a", explode("ids").alias("b")
    )
    pairs = pairs.where("a < b").groupBy("a", "b").count()
    pairs = pairs.where(col("count") >= _MIN_SHARED_BANDS)
    for endpoint in "ab":
        pairs = pairs.join(candidates.toDF(endpoint, f"{endpoint}_crowded"), endpoint)
    pairs = stored(
        pairs.where("NOT (a_crowded AND b_crowded)").select("a", "b"), "pairs"
    )
    large_bucket_edges = overlap.find_similarity_edges(
        bags.where("crowded"), config.threshold
    )
    return overlap.verified(pairs, bags, config.threshold).union(large_bucket_edges)
