"""Byte-level BPE: token ids of whole documents, and the bytes they decode to.

Documents of up to one chunk are encoded where they are read. Longer ones are
pre-tokenised in overlapping chunks in parallel, cut where the pre-token
boundaries of neighbouring chunks coincide, and their pieces encoded in
parallel. Decoding concatenates the raw bytes of the tokens.

Null texts count as empty and give no tokens; null or repeated ids and
repeated rows each keep their own output row; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.rows import KEYS, record_batches, row_keys, strings
from queuecast.llm.splicing import independent_pieces
from queuecast.plans.common import load

# The split pattern published with the vocabulary files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024

_DIGEST = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string())])
_DIGEST_SQL = "n_tokens long, ids_sha256 string, decoded_sha256 string"
_IDS = pa.field("ids", pa.list_(pa.int32()))


@lru_cache(maxsize=4)
def encoding(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per Python process."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={})


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pretoken_boundaries(text: str, is_end: bool) -> list[int]:
    """Ends of pre-tokens at which the text may be cut.

    Only the last pre-tokens of a chunk and runs of white space depend on what
    follows them, so neither counts as a boundary.
    """
    ends = [match.end() for match in regex.finditer(SPLIT_PATTERN, text)]
    return [end for end in ends if not text[end - 1].isspace()
            and (is_end or end < len(text) - 1)]


def _ids_text(ids: list[int]) -> bytes:
    return " ".join(map(str, ids)).encode()


def _digest_whole(ranks, with_ids: bool):
    """Columns 0.. are passed through; the last one is the text."""
    fields = [*_DIGEST, *([_IDS] if with_ids else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1):
                ids = encoder.encode_ordinary(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(_ids_text(ids)).hexdigest(),
                             hashlib.sha256(encoder.decode_bytes(ids)).hexdigest(), *([ids] if with_ids else [])))
            columns = [pa.array(values, field.type) for values, field in
                       zip(zip(*rows), fields, strict=True)] if rows else []
            if rows:
                yield pa.record_batch([batch.column(0), *columns],
                                      names=[batch.schema.names[0], *(field.name for field in fields)])
    return run


def _encode_pieces(ranks):
    schema = pa.schema([*((key, pa.int64()) for key in KEYS), ("n", pa.int32()),
                        ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)

        def rows():
            for batch in batches:
                a, b, n = (batch.column(i).to_pylist() for i in range(3))
                for i, text in enumerate(strings(batch.column(3))):
                    yield a[i], b[i], n[i], encoder.encode_ordinary(text)
        yield from record_batches(rows(), schema, lambda row: len(row[3]) + 10, 2_000_000)
    return run


def _digest_pieces(ranks, with_ids: bool):
    """Digest pieces that arrive document by document, in order, holding one at a time.

    With ids, those of one document are held as 32-bit numbers, about as large as its text.
    """
    schema = pa.schema([*((key, pa.int64()) for key in KEYS), *_DIGEST, *([_IDS] if with_ids else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)

        def rows():
            key, count, ids_hash, bytes_hash, every = None, 0, None, None, array("i")

            def finished() -> tuple:
                return *key, count, ids_hash.hexdigest(), bytes_hash.hexdigest(), *([every] if with_ids else [])
            for batch in batches:
                a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for i in range(batch.num_rows):
                    ids = batch.column(3)[i].as_py()
                    if (a[i], b[i]) != key:
                        if key:
                            yield finished()
                        key, count, every = (a[i], b[i]), 0, array("i")
                        ids_hash, bytes_hash = hashlib.sha256(), hashlib.sha256()
                    if ids:
                        ids_hash.update(b" " * bool(count) + _ids_text(ids))
                        bytes_hash.update(encoder.decode_bytes(ids))
                        count += len(ids)
                        if with_ids:
                            every.extend(ids)
            if key:
                yield finished()
        yield from record_batches(rows(), schema, lambda row: row[2] + 10 if with_ids else 100, 2_000_000)
    return run


def encode_pieces(documents: DataFrame, ranks_file: bytes, chunk: int = CHUNK_CHARS,
                  overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids (row keys, n, ids) of documents in pieces; n orders a document's pieces.

    ``documents`` has the two row keys and ``text``, without repeated rows.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(ranks_file)
    pieces = independent_pieces(documents, pretoken_boundaries, chunk, overlap)
    return pieces.mapInArrow(_encode_pieces(ranks),
                             f"{KEYS[0]} long, {KEYS[1]} long, n int, ids array<int>")


def encoded_documents(documents: DataFrame, ranks_file: bytes, chunk: int = CHUNK_CHARS,
                      overlap: int = OVERLAP_CHARS, with_ids: bool = False) -> DataFrame:
    """Per document (doc_id, text): token count and digests of its ids and decoded bytes.

    ``with_ids`` adds the token ids themselves, in column ``ids``.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(ranks_file)
    documents = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = _DIGEST_SQL + (", ids array<int>" if with_ids else "")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = documents.where(~is_long).mapInArrow(
        _digest_whole(ranks, with_ids), f"doc_id {id_type}, {found}")
    long = documents.where(is_long).select("doc_id", "text", *row_keys("doc_id", "text"))
    digests = (encode_pieces(long.select(*KEYS, "text").dropDuplicates(KEYS), ranks_file,
                             chunk, overlap)
               .repartition(*KEYS).sortWithinPartitions(*KEYS, "n")
               .mapInArrow(_digest_pieces(ranks, with_ids),
                           f"{KEYS[0]} long, {KEYS[1]} long, {found}"))
    return short.unionByName(long.select("doc_id", *KEYS).join(digests, KEYS).drop(*KEYS))


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    return encoded_documents(load(spark, sf_dir, "documents", "doc_id", "text"),
                             read_vocabulary("byte_bpe_50k.tiktoken"))
