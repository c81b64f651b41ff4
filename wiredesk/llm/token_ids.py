"""Batch-encode texts to token ids using a `tokenizers` vocabulary file."""

import json
import os
import string
from collections.abc import Callable, Container
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wiredesk.errors import SetupError
from wiredesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wiredesk.llm.words import scramble

# `token_ids` columns store binary arrays of this dtype, which NumPy reads without copying.
ID_TYPE = np.dtype("<u4")

# Word cache dimensions: number of slots, and maximum word bytes and token ids per slot.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 750_000, 23, 10
_WORDS_PER_CALL = 256
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def make_document_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], Ragged]:
    """Build an executor-side encoder that appends `end_id` to each text's token ids.

    No other special tokens are added. The file is broadcast, so it only has to exist on the driver.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(texts: pa.Array) -> Ragged:
        ids = _get_encoder(definition.value).encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    return encode


class Encoder:
    """Tokenizer wrapper that produces the same ids as `tokenizers` but caches them per word.

    A plain byte-level tokenizer never merges across the start of a word or the end of its letters,
    so texts can be split at those boundaries. Other tokenizers encode full texts without caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_plain_byte_level(config)
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        # Never split inside an added token or in the whitespace directly before one.
        added_bytes = [content.encode() for content in added_tokens.values()]
        self._closers = set(string.punctuation.encode()).difference(*added_bytes)
        self._openers = set(range(256)).difference(
            _WHITESPACE_LEAD_BYTES, [token[0] for token in added_bytes]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
        self._known = _WordCache(np.min_scalar_type(len(self._token_bytes)))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return Ragged.of_lists(
                pa.array([enc.ids for enc in encodings], pa.list_(pa.uint32()))
            )
        text_bytes = Ragged.of_bytes(texts)
        words, word_indices = text_bytes.cut(self._word_starts(text_bytes))
        ids = Ragged.of_bytes(
            self._known.ids(words, self._ask).take(word_indices.values)
        )
        return Ragged(
            ids.values.view(ID_TYPE),
            ids.offsets[word_indices.offsets] // ID_TYPE.itemsize,
        )

    def _word_starts(self, text_bytes: Ragged) -> np.ndarray:
        content = text_bytes.values.tobytes()

        def is_in(byte_values: Container[int]) -> np.ndarray:
            table = bytes(byte in byte_values for byte in range(256))
            return np.frombuffer(content.translate(table), bool)

        can_start_word = np.append(is_in(self._openers), False)
        can_start_word[text_bytes.offsets] = False
        starts = is_in(b" \n") & can_start_word[1:]
        starts[1:] |= starts[:-1] & is_in(b"\n")[:-1]
        starts[1:] |= (
            is_in(string.ascii_letters.encode())[:-1] & is_in(self._closers)[1:]
        )
        return starts

    def _ask(self, words: pa.Array) -> Ragged:
        """Tokenize words in batches, using token byte lengths to split the ids by word."""
        id_chunks = [np.zeros(0, ID_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            ]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_chunks)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return Ragged(
            ids, np.searchsorted(byte_offsets, Ragged.of_bytes(words).offsets)
        )


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words, with eviction on collision."""

    def __init__(self, id_type: np.dtype):
        self._keys = np.zeros((_SLOTS, (_SLOT_BYTES + 1) // 8), np.uint64)
        self._ids = np.zeros((_SLOTS, _SLOT_IDS), id_type)
        self._counts = np.zeros(_SLOTS, np.uint8)

    def ids(self, words: pa.Array, tokenize: Callable[[pa.Array], Ragged]) -> pa.Array:
        """Return each word's token ids as a binary value, calling `tokenize` for cache misses."""
        word_bytes = Ragged.of_bytes(words)
        # The cache key is the full word plus its length. Words too long for a key are never cached.
        sizes = np.minimum(word_bytes.lengths, _SLOT_BYTES + 1).astype(np.uint8)
        keys = np.column_stack([_pad_rows(word_bytes, _SLOT_BYTES), sizes]).view(
            np.uint64
        )
        slots = (scramble(reduce(scramble, keys.T)) % np.uint64(_SLOTS)).view(np.int64)
        is_miss = (self._keys[slots] != keys).any(axis=1)
        counts = self._counts[slots]
        cached_ids = self._ids[slots][np.arange(_SLOT_IDS) < counts[:, None]].astype(
            ID_TYPE
        )

        misses = np.flatnonzero(is_miss)
        new_ids = tokenize(words.take(misses))
        cacheable = np.flatnonzero(
            (sizes[misses] <= _SLOT_BYTES) & (new_ids.lengths <= _SLOT_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._keys[target_slots] = keys[misses[cacheable[first_indices]]]
        self._ids[target_slots] = _pad_rows(new_ids, _SLOT_IDS)[
            cacheable[first_indices]
        ]
        self._counts[target_slots] = new_ids.lengths[cacheable[first_indices]]
        cached_binary = Ragged(cached_ids, lengths_to_offsets(counts)).to_binary()
        return pc.replace_with_mask(cached_binary, is_miss, new_ids.to_binary())


def _pad_rows(rows: Ragged, width: int) -> np.ndarray:
    lengths = np.minimum(rows.lengths, width)
    matrix = np.zeros((rows.row_count, width), rows.values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = rows.values[
        concat_ranges(rows.offsets[:-1], lengths)
    ]
    return matrix


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
