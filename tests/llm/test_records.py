from __future__ import annotations

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from pyspark.errors import PythonException

from marketlake.llm.queries import token_records
from marketlake.llm.records import (
    CorruptRecordError,
    TokenRecords,
    frame_record,
    read_record,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    read_document_texts,
    with_clashing_columns,
)


def encode_texts(tokenizer, texts) -> list[np.ndarray]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def test_record_binary_layout():
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32
        )

    length = bytes.fromhex("0e00000000000000")
    payload = bytes.fromhex("0700000000000000 01 02 0201 0000")
    assert frame_record(7, np.array([258, 0]), 2) == length + masked_crc32(
        length
    ) + payload + masked_crc32(payload)


def test_detects_corruption_and_truncation_at_every_offset():
    record = frame_record(None, np.array([70_000, 1]), 4)
    doc_id, token_ids = read_record(io.BytesIO(record))
    assert (doc_id, token_ids.tolist()) == (None, [70_000, 1])
    for offset in range(len(record)):
        # Deliberately corrupt the record by truncating it or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 0x10]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_token_records_query_matches_tokenizer_output(spark, sample_tables, tokenizer):
    doc_ids, texts = zip(*sorted(read_document_texts(sample_tables).items()))
    token_ids = encode_texts(tokenizer, texts)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows(token_records(spark, sample_tables), list(expected))


def test_edge_case_rows_are_stored_in_id_order_and_support_random_access(
    spark, tmp_path, tokenizer, long_text
):
    ties = sorted(
        ["a tie", "a tie", "b tie"],
        key=lambda text: xxhash.xxh64_intdigest(text, 42) ^ 1 << 63,
    )
    rows = [
        *enumerate([*edge_case_texts(), long_text], -3),
        *((50, text) for text in ties),
        (None, "nameless"),
    ]
    doc_ids, texts = map(list, zip(*rows))
    docs = with_clashing_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    output_dir = tmp_path / "token files 100%"
    records = TokenRecords(spark, output_dir).write(docs, shards=3)

    files = sorted((output_dir / "data").iterdir())
    token_ids = encode_texts(tokenizer, texts)
    stream = io.BytesIO(b"".join(file.read_bytes() for file in files))
    stored = [read_record(stream) for _ in rows]
    assert len(files) == 3 and not stream.read()
    assert [(doc_id, ids.tolist()) for doc_id, ids in stored] == [
        (doc_id, ids.tolist()) for doc_id, ids in zip(doc_ids, token_ids)
    ]

    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            (ids.tobytes() for ids in token_ids),
        )
    )
    shuffled = collect_rows(records.read(seed=1))
    assert (
        collect_rows(records.read())
        == expected
        == sorted(shuffled, key=lambda row: row[1])
    )
    assert expected != shuffled == collect_rows(records.read(seed=1))
    assert collect_rows(records.read(records.index().filter("doc_id = 0"))) == [
        expected[3]
    ]

    with pytest.raises(FileExistsError):
        records.write(docs)
    files[0].write_bytes(b"\xff" + files[0].read_bytes()[1:])
    with pytest.raises(PythonException, match="damaged"):
        records.read().collect()
