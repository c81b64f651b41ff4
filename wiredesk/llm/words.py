"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiredesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_IS_VISIBLE = bytes(byte > 127 or not chr(byte).isspace() for byte in range(256))


def scramble(keys: np.ndarray, draw: np.ndarray | int = 0) -> np.ndarray:
    """Return the value at index `draw` of the SplitMix64 sequence seeded by each key."""
    state = keys + np.atleast_1d(draw).astype(np.uint64) * _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        state ^= state >> np.uint64(shift)
        state *= multiplier
    state ^= state >> np.uint64(31)
    return state


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Split each text into lowercase alphanumeric tokens and return their hashes."""
    spans = _find_alphanumeric_spans(texts)
    return Ragged(spans.hashes(spans.starts, spans.lengths), spans.offsets)


def tokenize_with_stems(texts: pa.Array, stem_bytes: tuple[int, ...]) -> Ragged:
    """Hash each `tokenize_alphanumeric` token and its prefixes of `stem_bytes` (ascending)."""
    spans = _find_alphanumeric_spans(texts)
    variant_counts = 1 + np.searchsorted(stem_bytes, spans.lengths)
    max_lengths = np.array([*stem_bytes, np.iinfo(np.int64).max])[
        concat_ranges(0, variant_counts)
    ]
    starts = np.repeat(spans.starts, variant_counts)
    lengths = np.repeat(spans.lengths, variant_counts)
    return Ragged(
        spans.hashes(starts, np.minimum(lengths, max_lengths)),
        lengths_to_offsets(variant_counts)[spans.offsets],
    )


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on whitespace, keeping punctuation, and hash the lowercase tokens."""
    spans = _TokenSpans(texts, _IS_VISIBLE, r"[^\x00-\x7f\PZ]|\x{85}")
    return Ragged(spans.hashes(spans.starts, spans.lengths), spans.offsets)


def ngrams(tokens: Ragged, n: int, keep_short: bool = False) -> Ragged:
    """Hash each text's n-grams in order. With `keep_short`, a text of 1 to n-1 tokens gets one."""
    lengths = tokens.lengths
    ngram_counts = np.maximum(lengths - n + 1, np.minimum(lengths, int(keep_short)))
    # Zero-pad between texts so that n-grams do not cross text boundaries.
    starts = tokens.offsets[:-1] + n * np.arange(tokens.row_count)
    padded = np.zeros(len(tokens.values) + n * (tokens.row_count + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = tokens.values
    rolling_hashes = padded[:-n].copy()
    for offset in range(1, n):
        rolling_hashes *= _MULTIPLIERS[0]
        rolling_hashes += padded[offset : offset - n]
    return Ragged(
        scramble(rolling_hashes[concat_ranges(starts, ngram_counts)]),
        lengths_to_offsets(ngram_counts),
    )


class _TokenSpans:
    """Byte spans of the tokens in lowercased texts, defined by the `is_token_byte` lookup table."""

    def __init__(self, texts: pa.Array, is_token_byte: bytes, separator_pattern: str):
        texts = pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " ")
        text_bytes = Ragged.of_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        content = text_bytes.values.tobytes() + b" " * 8
        token_mask = np.frombuffer(content.translate(is_token_byte), bool)
        boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_bytes.offsets)
        self._eight_bytes = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span in 8-byte chunks. Most spans fit in a single chunk."""
        hashes = scramble(self._read(starts, lengths), lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_reads = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_reads)
        chunk_offsets = 8 * concat_ranges(1, extra_reads)
        chunks = self._read(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        )
        np.add.at(hashes, span_indices, scramble(chunks, -chunk_offsets))
        return hashes

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def _find_alphanumeric_spans(texts: pa.Array) -> _TokenSpans:
    return _TokenSpans(texts, _IS_ALPHANUMERIC, r"[^\x00-\x7f\pL\pN\pM]")
