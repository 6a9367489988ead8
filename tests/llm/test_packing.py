from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from marketlake.llm.packing import pack_harmonic_bins, pack_sequences, piece_lengths
from marketlake.llm.queries import harmonic_packing
from tests.comparing import physical_plan
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    read_document_texts,
    with_clashing_columns,
)


def test_splits_documents_at_size_class_upper_bounds():
    assert list(piece_lengths(1500, 2048, 0.97)) == [1024, 409, 67]
    assert list(piece_lengths(4096 + 1000, 2048, 0.97)) == [2048, 2048, 1000]
    assert list(piece_lengths(2048 + 1500, 2048, 0)) == [2048, 1500]
    assert all(sum(piece_lengths(length, 100, 1)) == length for length in range(300))


def test_class_k_bins_hold_k_pieces_and_open_bins_are_merged():
    lengths = [6, 4, 12, 5, 4, 7, 4, 6, 3, 4]
    bins = pack_harmonic_bins(
        ((doc_id, np.zeros(length)) for doc_id, length in enumerate(lengths)),
        12,
        min_fill=0,
    )
    sizes = [[len(piece.ids) for piece in pieces] for pieces in bins]
    assert sizes == [[12], [6, 5], [7], [4, 4, 4], [6, 4, 2], [1]]


def test_pieces_cover_documents_and_sequences_contiguously_with_low_padding(
    spark, sample_tables, tokenizer
):
    result = harmonic_packing(spark, sample_tables)
    pieces = result.collect()
    texts = read_document_texts(sample_tables)
    encodings = dict(
        zip(
            texts,
            tokenizer.encode_batch(list(texts.values()), add_special_tokens=False),
        )
    )

    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = np.array([*encodings[piece.doc_id].ids, 1], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    assert doc_lengths == {
        doc_id: len(encoding) + 1 for doc_id, encoding in encodings.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
    assert "Exchange" not in physical_plan(result)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, long_text):
    texts = [*edge_case_texts(), long_text]
    docs = with_clashing_columns(
        documents(
            spark, [*texts, "twice", "twice"], [None, *range(1, len(texts)), -1, -1]
        )
    )
    tokens_by_doc = defaultdict(list)
    for sequence in pack_sequences(docs, capacity=500, pad_id=9).collect():
        tokens = np.frombuffer(sequence.tokens, "<u4")
        assert len(tokens) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 500
        )
        assert (tokens[sequence.n_tokens :] == 9).all()
        for piece in sequence.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                tokens[piece.offset : piece.offset + piece.length].tolist(), piece.start
            )

    def enumerate_tokens(text):
        return list(
            enumerate([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        )

    assert sorted(tokens_by_doc.pop(-1)) == sorted(2 * enumerate_tokens("twice"))
    assert [sorted(tokens_by_doc[i or None]) for i in range(len(texts))] == list(
        map(enumerate_tokens, texts)
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    assert pack_sequences(documents(spark, ["a b c"])).selectExpr(
        "n_tokens", "length(tokens)"
    ).first() == (4, 16)
