"""Tokenisers against their libraries on whole texts, with chunks small enough to be spliced."""

import hashlib
import random

import pytest

from queuecast.llm import byte_bpe, token_counts

PARTS = ["a", "bc ", "  ", "\n\n", "é", "'s", "12", "!!", "\t", " ", "hello ", "▁", "日本", "😀", "x" * 300]


def _rows():
    rng = random.Random(1)
    made = [(i, "".join(rng.choices(PARTS, k=rng.choice([10, 400])))) for i in range(25)]
    return [(100, ""), (101, None), (None, "abc  d"), (102, "a" * 3000), (102, "a" * 3000), *made]


@pytest.fixture(scope="module")
def documents(spark):
    # A further column may share its name with an output column.
    return spark.createDataFrame([(*row, 1) for row in _rows()], "doc_id long, text string, n_tokens int")


def _sorted(rows):
    return sorted(rows, key=lambda row: (row[0] is None, str(row)))


def test_byte_bpe_equals_encoding_whole_texts(documents):
    ranks = byte_bpe.read_vocabulary("byte_bpe_50k.tiktoken")
    encoder = byte_bpe.encoding(ranks)
    expected = []
    for doc_id, text in _rows():
        ids = encoder.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    found = byte_bpe.encoded_documents(documents, ranks, chunk=200, overlap=16)
    assert _sorted(map(tuple, found.collect())) == _sorted(expected)
    assert byte_bpe.encoded_documents(documents.limit(0), ranks).isEmpty()
    kept = byte_bpe.encoded_documents(documents, ranks, chunk=200, overlap=16, with_ids=True).collect()
    assert _sorted((r.doc_id, r.ids) for r in kept) == _sorted(
        (doc_id, encoder.encode_ordinary(text or "")) for doc_id, text in _rows())


def test_token_counts_equal_encoding_whole_texts(documents):
    model = token_counts.read_vocabulary("piece_bpe_32k.model")
    encoder = token_counts.processor(model)
    expected = []
    for doc_id, text in _rows():
        count = len(encoder.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), count, count > 50))
    found = token_counts.counted_documents(documents, model, limit=50, chunk=200, overlap=16)
    assert _sorted(map(tuple, found.collect())) == _sorted(expected)
