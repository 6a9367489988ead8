from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from marketlake.llm.tokens import DEFAULT_VOCABULARY
from tests.llm.corpus import edge_case_texts, generate_text, write_corpus


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="session")
def long_text() -> str:
    """Return a text larger than the chunks that tasks process."""
    return generate_text(99, 200_000, 12)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> Path:
    texts = edge_case_texts()
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (7 * i - 20, text, [None, "en"][i % 2], [None, "a", "b"][i % 3], None)
            for i, text in enumerate(texts)
        ],
        labels=[(7 * i - 20, [None, 0, 1][i % 3], None) for i in range(len(texts) + 2)],
        benchmark=[
            (10, "TWO, words!"),
            (9, generate_text(1, 30)),
            (100, generate_text(1, 20)),
            (3, None),
            (4, "?!"),
            (5, "again"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))
