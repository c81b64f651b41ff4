"""Vectorized Smith-Waterman local alignment for pairs of word sequences."""

from typing import NamedTuple

import numpy as np

from wiredesk.llm.ragged import concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

_MAX_CELLS_PER_BATCH = 1 << 16
# Each cell packs its score into the high 32 bits and its alignment's start into the low 32 bits.
_SCORE_UNIT = 1 << 32


class Spans(NamedTuple):
    """Contiguous ranges within a shared array of word hashes."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def padded(self, indices: np.ndarray, fill_value: int) -> np.ndarray:
        """Return the selected spans as matrix rows, right-padded with `fill_value`."""
        lengths = self.lengths[indices]
        matrix = np.full((len(indices), lengths.max()), fill_value, self.words.dtype)
        in_span = np.arange(matrix.shape[1]) < lengths[:, None]
        matrix[in_span] = self.words[concat_ranges(self.starts[indices], lengths)]
        return matrix


def compute_local_alignments(items: Spans, passages: Spans) -> np.ndarray:
    """Return the best alignment's (score, start, end) for each item and passage pair.

    Offsets are relative to the passage. Items and passages must be non-empty.
    """
    results = np.zeros((len(items.starts), 3), np.int64)
    # Batch pairs of similar shape together to minimize work spent on padding.
    log_heights, log_widths = np.ceil(
        np.log2([items.lengths, passages.lengths])
    ).astype(np.int64)
    shape_keys = log_heights << 8 | log_widths
    for shape_key in np.unique(shape_keys):
        indices = np.flatnonzero(shape_keys == shape_key)
        batch_size = max(_MAX_CELLS_PER_BATCH >> log_widths[indices[0]], 1)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            results[batch] = _align(items.padded(batch, 0), passages.padded(batch, 1))
    return results


def _align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    pairs = np.arange(len(passages))
    columns = np.arange(passages.shape[1] + 1)
    gap_penalties = columns * GAP * _SCORE_UNIT
    row = np.tile(columns, (len(pairs), 1))
    best_cells, ends = np.zeros((2, len(pairs)), np.int64)
    for words in items.T:
        match_scores = np.where(
            passages == words[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] + GAP * _SCORE_UNIT
        )
        # With a linear gap penalty, the gaps along a row reduce to a cumulative maximum.
        row = (
            np.maximum.accumulate(np.maximum(row, columns) - gap_penalties, axis=1)
            + gap_penalties
        )
        best_cols = row.argmax(axis=1)
        improved = row[pairs, best_cols] > best_cells
        best_cells[improved], ends[improved] = (
            row[pairs, best_cols][improved],
            best_cols[improved],
        )
    return np.column_stack([*np.divmod(best_cells, _SCORE_UNIT), ends])
