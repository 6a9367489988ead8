from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.arrays import TokenizedTexts
from tests.llm.corpus import split_words


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "\0", "é", "x" * 7, "y" * 16, " ", "\n"]), max_size=30
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    hashes = tokenized.hashes().tolist()
    assert tokenized.array().to_pylist() == words
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    }
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)
