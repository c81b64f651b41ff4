"""Count SentencePiece BPE tokens with vectorized merges over a batch of pre-tokens.

Texts are split into pre-tokens at boundaries that no vocabulary piece can span. The distinct
pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the
lowest-ranked pair in every pre-token (leftmost on ties) until no mergeable pairs remain. The
remaining symbols determine the token count.
"""

import heapq
import sys
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor

from wiredesk.errors import SetupError
from wiredesk.llm.batches import apply_text_udf
from wiredesk.llm.ragged import Ragged, lengths_to_offsets

_SPACE_MARK = "▁"
_SLICE_BYTES = 4 << 20
# The vectorized path needs one iteration per merge, so long pre-tokens use an equivalent
# heap-based algorithm.
_MAX_VECTORIZED_LENGTH = 256


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` (UTF-8) and `n_tokens` of its full text.

    BOS and EOS tokens are not counted, and their literal names are treated as ordinary text. Null
    text is treated as empty and has zero tokens. Duplicate rows and null ids are preserved; other
    columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(model.value).count(texts.to_pylist()))

    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        apply_text_udf(docs.sparkSession, count_batch, "LONG", _SLICE_BYTES).alias(
            "n_tokens"
        ),
    )


class TokenCounter:
    """Token counter for BPE models with byte fallback. SentencePiece only normalizes the input."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        # Sentinel that terminates each pre-token and represents unknown characters. Never merged.
        self._stop = len(processor)
        self._symbols = np.full(sys.maxunicode + 1, self._stop, np.int32)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        merges = []
        for piece, piece_id in piece_ids.items():
            piece_bytes = list(piece.encode())
            self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
            for left, right in (
                (piece[:pos], piece[pos:]) for pos in range(1, len(piece))
            ):
                if left in piece_ids and right in piece_ids:
                    merges.append((piece_ids[left] << 32 | piece_ids[right], piece_id))
        keys, merged_ids = zip(*sorted(merges))
        # The last merge table entry is a sentinel for all unmergeable pairs.
        self._no_merge = len(keys)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._merged = np.array(merged_ids)
        costs = [-processor.get_score(piece_id) for piece_id in merged_ids]
        self._ranks = np.unique([*costs, np.inf], return_inverse=True)[1]

        sample = list(piece_ids)[::16]
        probes = [" ".join(sample), "".join(sample), chr(sys.maxunicode) * 2]
        if self.count(probes).tolist() != [
            len(processor.encode(probe)) for probe in probes
        ]:
            raise SetupError(
                "tokens can be counted only for BPE models with byte fallback"
            )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ") for text in texts
        ]
        text_bytes = Ragged.of_bytes(pa.array(normalized, pa.string()))
        byte_pairs = (
            np.roll(text_bytes.values, 1).astype(np.uint16) << 8 | text_bytes.values
        )
        pre_tokens, pre_token_indices = text_bytes.cut(
            self._may_cut.ravel()[byte_pairs]
        )

        content = Ragged.of_bytes(pre_tokens).values.tobytes().decode()
        code_points = np.frombuffer(content.encode("utf-32-le"), "<u4")
        symbols = self._symbols[code_points].astype(np.int64)
        symbols = Ragged(
            symbols, lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        )
        # Byte fallback: an out-of-vocabulary character produces one token per UTF-8 byte.
        extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        unmerged_counts = symbols.reduce(
            np.add, 1 + extra_bytes * (symbols.values == self._stop)
        )
        token_counts = unmerged_counts - self._count_merges(symbols)
        return pre_token_indices.reduce(np.add, token_counts[pre_token_indices.values])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge table index of each symbol pair."""
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, indices, self._no_merge)

    def _count_merges(self, pre_tokens: Ragged) -> np.ndarray:
        merge_counts = np.zeros(pre_tokens.row_count, np.int64)
        for row in np.flatnonzero(pre_tokens.lengths >= _MAX_VECTORIZED_LENGTH):
            start, end = pre_tokens.offsets[row : row + 2]
            merge_counts[row] = self._count_merges_by_heap(
                pre_tokens.values[start:end].tolist()
            )

        symbols = np.insert(pre_tokens.values, pre_tokens.offsets[1:], self._stop)
        pairs = self._pairs(symbols, np.roll(symbols, -1))
        rows = np.arange(pre_tokens.row_count)
        lengths = pre_tokens.lengths + 1
        while len(rows):
            rank_keys = self._ranks[pairs] << 32 | np.arange(len(pairs))
            pos = (
                np.minimum.reduceat(rank_keys, lengths_to_offsets(lengths)[:-1])
                & 0xFFFFFFFF
            )
            is_active = (pairs[pos] != self._no_merge) & (
                lengths <= _MAX_VECTORIZED_LENGTH
            )
            pos = pos[is_active]
            symbols[pos] = self._merged[pairs[pos]]
            pairs[pos - 1] = self._pairs(symbols[pos - 1], symbols[pos])
            pairs[pos] = self._pairs(symbols[pos], symbols[pos + 2])
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            rows = rows[is_active]
            lengths = lengths[is_active] - 1
            merge_counts[rows] += 1
        return merge_counts

    @cached_property
    def _merge_by_key(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._keys.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _count_merges_by_heap(self, symbols: list[int]) -> int:
        symbols = [self._stop, *symbols, self._stop]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap, merge_count = [], 0

        def get_pair_key(pos: int) -> int:
            return symbols[pos] << 32 | symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if merge := self._merge_by_key.get(get_pair_key(pos)):
                heapq.heappush(heap, (merge[0], pos, get_pair_key(pos), merge[1]))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            _, pos, queued_key, merged_id = heapq.heappop(heap)
            if get_pair_key(pos) == queued_key:
                symbols[pos], symbols[next_pos[pos]] = merged_id, self._stop
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                merge_count += 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return merge_count


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)
