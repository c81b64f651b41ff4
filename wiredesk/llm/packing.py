"""Pack documents into training sequences by best-fit decreasing, splitting only oversized ones.

Based on Ding et al., "Fewer truncations improve language modeling" (2024). Pieces are processed
longest first, and each is assigned to the open sequence with the smallest remaining capacity that
fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, so they are placed in runs using only a length
histogram. The size of this plan depends on the capacity, not on the corpus. Spark then ranks the
pieces of each length and joins them to the plan. The result matches a single pass over the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from wiredesk.llm import token_ids
from wiredesk.llm.batches import prepare, iter_text_slices
from wiredesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import salt, get_shuffle_partitions

_PIECES_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, token_ids BINARY"


class PlacementRun(NamedTuple):
    """Equal-length pieces, from `first_rank`, placed in consecutive sequences at `first_offset`."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Sequence id ranges grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        """Register sequences with the given remaining capacity."""
        if free_space and sequences:
            self._with_room[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for `length` as (free space, sequences), or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._with_room[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def pack_best_fit_decreasing(
    counts: dict[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Yield best-fit decreasing placements, given the number of pieces of each length.

    The number of runs is bounded: each length adds at most three sequence ranges, and a sequence
    can hold fewer than `sqrt(2 * capacity)` distinct lengths.
    """
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequences = best_fit
            else:
                num_needed = -(-remaining // (capacity // length))
                free_space = capacity
                sequences = range(num_sequences, num_sequences + num_needed)
                num_sequences += num_needed
            # A sequence that receives a piece stays the best fit until this length no longer fits.
            per_sequence = min(free_space // length, remaining)
            num_used = min(len(sequences), remaining // per_sequence)
            yield PlacementRun(
                length,
                rank,
                num_used * per_sequence,
                sequences.start,
                per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, sequences[num_used:])
            open_sequences.add(free_space - per_sequence * length, sequences[:num_used])
            rank += num_used * per_sequence


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `token_ids`. Only documents longer than
    `capacity` are split, and every piece after the first is full. Null or empty text yields only
    `end_id`. Duplicate rows and null ids are processed normally. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    encode = token_ids.make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            ids = encode(texts)
            piece_counts = -(-ids.lengths // capacity)
            doc_index = np.repeat(np.arange(len(rows)), piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            end = (
                ids.lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": Ragged(
                        ids.values, lengths_to_offsets(end - start)
                    ).to_binary(),
                }
            )

    rows = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return rows.mapInArrow(split_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `doc_id`, `piece` and `length`.

    Lengths must be between 1 and `capacity`. Pieces of equal length are ordered deterministically
    from their ids, and duplicate rows are placed separately. Existing `sequence_id` and `offset`
    columns are replaced; all other columns are preserved.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    # Lengths can be skewed, so rank within salted buckets and add cumulative bucket counts.
    bucket = salt(["doc_id", "piece"], get_shuffle_partitions(pieces)).alias("cell")
    salted = pieces.select("length", bucket, struct("*").alias("row"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(salted.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    runs = np.array(list(pack_best_fit_decreasing(counts, capacity)), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, runs.T)))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    buckets = (
        salted.groupBy("length", "cell")
        .count()
        .select("length", "cell", bucket_offset.alias("before"))
    )
    bucket_window = Window.partitionBy("length", "cell").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    ranked = salted.join(buckets, ["length", "cell"]).withColumn("rank", rank)
    joined = ranked.join(broadcast(runs), "length").withColumn(
        "nth", expr("rank - first_rank")
    )
    return joined.where("nth >= 0 AND nth < pieces").select(
        "row.*",
        expr("first_sequence + nth DIV per_sequence").alias("sequence_id"),
        expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, and list its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
