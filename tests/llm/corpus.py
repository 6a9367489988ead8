"""Synthetic test texts and helpers for building tables from them."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.llm.tables import SCHEMAS
from marketlake.session import literal_frame

# Output and intermediate column names used by the operators, plus some names that require quoting.
CLASHING_NAMES = (
    "row row_key count copy key lines dropped fingerprint component words spans cut start kept n_words N_LINES score "
    "tokens part block turns page http payload a.b"
).split() + ["two words"]


def generate_text(seed: int, n_words: int, words_per_line: int | None = None) -> str:
    """Generate random words of two to eight lowercase letters. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, repetitive and duplicate texts, plus unusual whitespace and Unicode."""
    shared_text = generate_text(1, 70, 14)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c\n",
        "one",
        "Two Words",
        "two  words\n",
        "three short words",
        "a\u00a0b\u2003c\x1cd\x00e \x85 f\u2028g",
        "ÉCOLE École İstanbul ΣΊΣΥΦΟΣ 日本語のテキスト 🙂🙂 e\u0301 it's we'll  don't\n\n 12 3.4",
        "école école istanbul σίσυφος 日本語のテキスト 🙂🙂 e\u0301 IT'S WE'LL  DON'T\n\n 12 3.4",
        "again " * 300,
        "again " * 200,
        "the same long line\n" * 40,
        shared_text,
        shared_text,
        shared_text.upper().replace("\n", " \r\n\t"),
        f"{generate_text(2, 90, 15)}\n{shared_text}\n{generate_text(3, 40)}",
        "x" * 5000,
    ]


def documents(
    spark: SparkSession, texts, ids=None, lang="en", source="web", partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame. `lang` and `source` each accept a single value or a list of per-row values."""
    columns = [
        value if isinstance(value, list) else [value] * len(texts)
        for value in (lang, source)
    ]
    lengths = (len(text) if text else None for text in texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, *columns, lengths)
    return literal_frame(spark, list(rows), SCHEMAS["documents"]).coalesce(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def write_corpus(spark: SparkSession, corpus_dir: Path, **tables: list[tuple]) -> Path:
    """Write every corpus table as a Parquet file. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            literal_frame(spark, tables.get(name, []), schema).toArrow(),
            corpus_dir / f"{name}.parquet",
        )
    return corpus_dir


def read_document_texts(corpus_dir: Path) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }
