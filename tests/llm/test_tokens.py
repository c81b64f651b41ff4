from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import to_multiset
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from wiredesk.llm.queries import BYTE_BPE_VOCABULARY, SENTENCEPIECE_VOCABULARY
from wiredesk.llm.token_counts import TokenCounter, count_tokens
from wiredesk.llm.token_ids import Encoder, get_vocabulary_path

FRAGMENTS = [
    *"the ing A é 日本 😀 42 's 'll <|endoftext|> <| <s> ▁ ... ?!".split(),
    *" \n\t\r\x00\x1c\x85  　'.,",
    *["  ", "\n\n", " " * 17],
]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


@cache
def encoders(name):
    tokenizer_json = Path(get_vocabulary_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@cache
def counters():
    model = Path(get_vocabulary_path(SENTENCEPIECE_VOCABULARY)).read_bytes()
    return TokenCounter(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("name", [BYTE_BPE_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = encoders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()] == expected


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_token_counts_match_sentencepiece(texts):
    counter, reference = counters()
    assert counter.count(texts).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", " ", "=", "theresting", "é"])
def test_handles_pre_tokens_of_any_length(unit):
    counter, reference = counters()
    texts = [unit * count for count in (25, 254, 255, 256, 257, 20_001)]
    assert counter.count(texts).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    _, reference = counters()
    path = get_vocabulary_path(SENTENCEPIECE_VOCABULARY)
    assert to_multiset(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), path)
    ) == to_multiset(
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    assert count_tokens(make_documents_df(spark, []), path).collect() == []
