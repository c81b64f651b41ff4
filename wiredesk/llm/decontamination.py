"""Detection of exact and edited copies of benchmark items in training documents.

The first pass computes the document frequency of each word n-gram in the benchmark. An item's
rarer n-grams become its *seeds*, which excludes common phrases. The second pass looks up every
corpus n-gram in the seed index and aligns the passage around each hit with the item.

Frequencies are ranked per item, so an item that leaked into a third of the corpus still has seeds.
The benchmark is broadcast in shards of bounded size, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, octet_length, size

from wiredesk.functions.values import total
from wiredesk.llm.alignment import MATCH, Spans, compute_local_alignments
from wiredesk.llm.batches import apply_text_udf, prepare, iter_text_slices
from wiredesk.llm.ragged import Ragged, bounded_slices, concat_ranges
from wiredesk.llm.words import ngrams, tokenize_alphanumeric
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import salt

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<item_id LONG, similarity DOUBLE, first_word LONG, end_word LONG>>"
)
_MAX_HITS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item, ignoring case and punctuation.

    A matching word scores 2; a substitution, insertion or deletion scores -1. A passage must reach
    either `similarity` times the exact-match score, or the score of `always_words` matching words.
    Scores below that of `least_words` words are treated as noise unless the whole item matches.

    The seeds are the rarest `seed_share` of an item's n-grams of length `seed_words`. One edit
    breaks at most `seed_words` n-grams, so the defaults tolerate about one edit per four words.
    """

    similarity: float = 0.5
    always_words: int = 25
    least_words: int = 10
    seed_words: int = 3
    seed_share: float = 0.8
    shard_bytes: int = 8 << 20

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score for items of the given lengths, in words."""
        required_words = np.clip(
            self.similarity * item_lengths, self.least_words, self.always_words
        )
        return MATCH * np.minimum(required_words, item_lengths)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    Each row has `doc_id`, `item_id`, the best passage's `similarity` (1 for an exact match) and its
    range [`first_word`, `end_word`). Null or empty texts and items shorter than a seed never match.
    Duplicate documents are reported separately, while duplicate items are reported once. Null IDs
    are preserved. Other columns are ignored.
    """
    shard_results = (
        docs.select("doc_id", inline(matches))
        for matches in _build_match_columns(docs, benchmark, config)
    )
    return reduce(DataFrame.union, shard_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    clean_docs = docs
    for shard_id, matches in enumerate(_build_match_columns(docs, benchmark, config)):
        # Materialize between shards so that a task never holds more than one shard in memory.
        clean_docs = (stored(clean_docs, "clean") if shard_id else clean_docs).where(
            size(matches) == 0
        )
    return clean_docs


class NGramSet:
    """A set of n-gram hashes with a prefilter that rejects most non-members in a single lookup."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.unique(grams)
        prefix_bits = max(len(self.grams).bit_length() + 3, 18)
        self._shift = np.uint64(64 - prefix_bits)
        self._is_possible = np.zeros(1 << prefix_bits, bool)
        self._is_possible[self.grams >> self._shift] = True

    def find(self, grams: Ragged) -> tuple[np.ndarray, ...]:
        """Return the row, position within the row and set index of each n-gram found in the set."""
        candidate_idx = np.flatnonzero(
            self._is_possible[(grams.values >> self._shift).view(np.int64)]
        )
        gram_ids = np.searchsorted(self.grams[:-1], grams.values[candidate_idx])
        is_hit = self.grams[gram_ids] == grams.values[candidate_idx]
        rows = np.searchsorted(grams.offsets, candidate_idx[is_hit], "right") - 1
        return rows, candidate_idx[is_hit] - grams.offsets[rows], gram_ids[is_hit]


class SeedIndex:
    """An inverted index from seed n-grams to items and positions for one benchmark shard."""

    def __init__(
        self,
        item_ids: pa.Array,
        words: Ragged,
        holders: np.ndarray,
        config: MatchConfig,
    ):
        """Build the index. `holders` is the document frequency of each n-gram, in item order."""
        self._item_ids = item_ids
        self._words = words
        self._matching = config
        grams = ngrams(words, config.seed_words)
        item_idx = grams.owners()
        positions = concat_ranges(0, grams.lengths)
        frequency_order = np.lexsort((holders, item_idx))
        seed_counts = np.ceil(config.seed_share * grams.lengths).astype(int)
        last_seed_idx = grams.offsets[:-1] + seed_counts - 1
        is_seed = holders <= holders[frequency_order[last_seed_idx[item_idx]]]
        # Ensure every window of an item has a seed, so that partial leaks are also detected.
        is_seed |= _is_local_minimum(
            holders, config.always_words - config.seed_words + 1
        )

        self._seeds = NGramSet(grams.values[is_seed])
        seed_ids = np.searchsorted(self._seeds.grams, grams.values[is_seed])
        keys, first_idx = np.unique(
            seed_ids << 32 | item_idx[is_seed], return_index=True
        )
        self._items = item_idx[is_seed][first_idx]
        self._places = positions[is_seed][first_idx]
        self._offsets = np.searchsorted(
            keys >> 32, np.arange(len(self._seeds.grams) + 1)
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items found in each text."""
        words = tokenize_alphanumeric(texts)
        text_idx, item_idx, bucket = self._seeded_cells(words).T
        item_lengths = self._words.offsets[item_idx + 1] - self._words.offsets[item_idx]
        window_starts = np.maximum((bucket - 1) * item_lengths, 0)
        window_ends = np.minimum((bucket + 3) * item_lengths, words.lengths[text_idx])
        scores, match_starts, match_ends = compute_local_alignments(
            Spans(self._words.values, self._words.offsets[item_idx], item_lengths),
            Spans(
                words.values,
                words.offsets[text_idx] + window_starts,
                window_ends - window_starts,
            ),
        ).T
        match_idx = np.flatnonzero(scores >= self._matching.needed_scores(item_lengths))
        match_idx = match_idx[np.argsort(-scores[match_idx], kind="stable")]
        best_idx = match_idx[
            np.unique(
                text_idx[match_idx] << 32 | item_idx[match_idx], return_index=True
            )[1]
        ]
        match_fields = {
            "item_id": self._item_ids.take(item_idx[best_idx]),
            "similarity": (scores / (MATCH * item_lengths))[best_idx],
            "first_word": (window_starts + match_starts)[best_idx],
            "end_word": (window_starts + match_ends)[best_idx],
        }
        offsets = np.searchsorted(text_idx[best_idx], np.arange(len(texts) + 1))
        return Ragged(
            pa.record_batch(match_fields).to_struct_array(), offsets
        ).to_lists()

    def _seeded_cells(self, words: Ragged) -> np.ndarray:
        """Return (text index, item index, bucket) candidates, deduplicated per batch of seed hits.

        The bucket is the item's start position implied by a seed hit, divided by the item's length.
        """
        rows, positions, seed_ids = self._seeds.find(
            ngrams(words, self._matching.seed_words)
        )
        posting_counts = self._offsets[seed_ids + 1] - self._offsets[seed_ids]
        candidates = [np.zeros((0, 3), np.int64)]
        for batch in bounded_slices(posting_counts, _MAX_HITS_PER_BATCH):
            posting_idx = concat_ranges(
                self._offsets[seed_ids[batch]], posting_counts[batch]
            )
            text_idx, hit_positions = (
                np.repeat(values[batch], posting_counts[batch])
                for values in (rows, positions)
            )
            item_idx = self._items[posting_idx]
            bucket = (hit_positions - self._places[posting_idx]) // self._words.lengths[
                item_idx
            ]
            candidates.append(
                np.unique(np.column_stack([text_idx, item_idx, bucket]), axis=0)
            )
        return np.concatenate(candidates)


def _is_local_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Flag values that are the leftmost minimum of at least one sliding window."""
    is_minimum = np.zeros(len(values), bool)
    if len(values) >= window_size:
        starts = np.arange(len(values) - window_size + 1)
        min_idx = starts.copy()
        for offset in range(1, window_size):
            min_idx = np.where(
                values[starts + offset] < values[min_idx], starts + offset, min_idx
            )
        is_minimum[min_idx] = True
    return is_minimum


def _build_match_columns(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing the shard's items found in each row's text."""
    prepare(docs.sparkSession)
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_shards = (
        items.agg(total(octet_length("text"))).first()[0] // config.shard_bytes + 1
    )
    for shard_id in range(num_shards):
        yield _build_match_column(
            docs, items.where(salt(items.columns, num_shards) == shard_id), config
        )


def _build_match_column(
    docs: DataFrame, shard: DataFrame, config: MatchConfig
) -> Column:
    item_ids, item_texts = (
        column.combine_chunks() for column in shard.toArrow().sort_by("item_id")
    )
    words = tokenize_alphanumeric(item_texts)
    doc_freqs = _count_document_frequencies(
        docs, ngrams(words, config.seed_words).values, config.seed_words
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        SeedIndex(item_ids, words, doc_freqs, config)
    )
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_index.value.matches(texts),
        _MATCHES_SCHEMA,
    )


def _count_document_frequencies(
    docs: DataFrame, grams: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the documents that contain each of the given n-grams."""
    gram_set = NGramSet(grams)
    broadcast_grams = docs.sparkSession.sparkContext.broadcast(gram_set)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_grams.value.grams), np.int64)
        for _, texts in iter_text_slices(batches):
            rows, _, gram_ids = broadcast_grams.value.find(
                ngrams(tokenize_alphanumeric(texts), ngram_size)
            )
            np.add.at(doc_freqs, np.unique(gram_ids << 32 | rows) >> 32, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "gram LONG, holders LONG"
    )
    gram_ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("gram").sum("holders").toArrow()
    )
    return np.bincount(gram_ids, totals, len(gram_set.grams))[
        np.searchsorted(gram_set.grams, grams)
    ]
