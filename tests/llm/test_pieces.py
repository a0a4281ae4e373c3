"""Sentence-piece encoding by merge rounds against the library itself."""

import hashlib
import random

from queuecast.llm import piece_bpe
from queuecast.llm.byte_bpe import read_vocabulary

PARTS = ["a", "the", "ing", " ", "  ", " " * 40, "▁", "\t", "\n", "==", "---", "日", "é", "😀", "\0", "22", ".", "ÿ"]


def _texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.choice([1, 5, 40, 400]))) for _ in range(300)]
    made += ["".join(rng.choices(letters, k=60)) for letters in ("ab", "= ", "0a", "thein") for _ in range(50)]
    return made + [" " * n + end for n in range(36) for end in ("", "the", "日")] + ["x" * 500, "", " "]


def test_merge_rounds_equal_the_library():
    model_file = read_vocabulary("piece_bpe_32k.model")
    encoder, library = piece_bpe.piece_encoder(model_file), piece_bpe.processor(model_file)
    texts = _texts()
    for text, ids in zip(texts, encoder.encode(texts, [True] * len(texts)), strict=True):
        assert ids.tolist() == library.encode(text), text
        assert encoder.decode(ids).decode() == library.decode(ids.tolist())


def test_very_long_words_take_few_rounds():
    model_file = read_vocabulary("piece_bpe_32k.model")
    encoder, library = piece_bpe.piece_encoder(model_file), piece_bpe.processor(model_file)
    for text in (" " * 300_000, "x" * 100_000, "ab0" * 50_000):
        assert encoder.encode([text], [True])[0].tolist() == library.encode(text)


def test_documents_equal_the_library_also_in_pieces(spark):
    model_file = read_vocabulary("piece_bpe_32k.model")
    library = piece_bpe.processor(model_file)
    # Null and repeated ids, repeated rows, null and empty texts; one column is named like a result.
    rows = [*enumerate(_texts()), (None, "a  b"), (7, None), (7, None), (8, "the end " * 90), (8, "the end " * 90),
            (None, "日本" * 200)]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_tokens int")
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_eos=True)
        expected.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    encoded = piece_bpe.encode_documents(documents, model_file, chunk=100)
    found = [tuple(row) for row in piece_bpe.digested(*encoded, model_file).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert piece_bpe.digested(*piece_bpe.encode_documents(documents.limit(0), model_file), model_file).isEmpty()
