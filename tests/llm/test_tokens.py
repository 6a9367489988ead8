from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import tokens
from marketlake.llm.tokens import Encoder
from tests.llm.corpus import edge_case_texts, read_document_texts

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZé×ж1.,'日🙂",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
FRAGMENTS += ["\0", "z" * 22]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str().encode())


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encoded(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 4)
    monkeypatch.setattr(tokens, "_POOL_IDS", 1000)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path.read_bytes())
    reference_tokenizer = Tokenizer.from_file(str(path))
    for text in filter(None, edge_case_texts()):
        assert encoded(encoder, [text]) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_encoder_matches_tokenizer_on_sample_corpus(encoder, tokenizer, samples):
    texts = [text or "" for text in read_document_texts(samples / "sf0.001").values()]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoded(encoder, texts[::2]) == expected[::2]
    assert encoded(encoder, texts) == expected
