"""Token counts of whole documents under a sentence-piece vocabulary.

Documents of up to one chunk are counted where they are read. Longer ones are
encoded in overlapping chunks with token offsets, cut at token boundaries that
both neighbours found and that no merge can cross, and counted piece by piece.

Null texts count as empty and have no tokens; null or repeated ids and
repeated rows each keep their own output row; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.byte_bpe import read_vocabulary
from queuecast.llm.rows import KEYS, record_batches, row_keys, strings
from queuecast.llm.splicing import independent_pieces
from queuecast.plans.common import load

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
TOKEN_LIMIT = 4_096

# The encoder writes a space as this mark; no vocabulary entry holds one after
# another character, so no token spans the place before a space.
SPACE_MARKS = " ▁"


@lru_cache(maxsize=4)
def processor(model_file: bytes) -> sentencepiece.SentencePieceProcessor:
    """The encoder of a model file's content, built once per Python process."""
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


def token_boundaries(model):
    """Token boundaries before a space, found by encoding the text with offsets."""
    def found(text: str, is_end: bool) -> list[int]:
        encoded = processor(model.value).encode(text, return_type="offset_mapping")
        starts = {begin for begin, _ in encoded["offsets"]}
        return sorted(x for x in starts if 0 < x < len(text) and text[x] in SPACE_MARKS
                      and text[x - 1] not in SPACE_MARKS)
    return found


def _count_whole(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = processor(model.value)
        for batch in batches:
            counts = [len(encoder.encode(text.as_py() or "", num_threads=1))
                      for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])
    return run


def _count_pieces(model):
    schema = pa.schema([*((key, pa.int64()) for key in KEYS), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = processor(model.value)

        def rows():
            for batch in batches:
                a, b, n = (batch.column(i).to_pylist() for i in range(3))
                for i, text in enumerate(strings(batch.column(3))):
                    # A later piece starts with a space, which the encoder adds by itself.
                    yield a[i], b[i], len(encoder.encode(text[1:] if n[i] else text))
        yield from record_batches(rows(), schema)
    return run


def counted_documents(documents: DataFrame, model_file: bytes, limit: int = TOKEN_LIMIT,
                      chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Per document (doc_id, text): UTF-8 bytes, tokens, and whether they exceed ``limit``."""
    model = documents.sparkSession.sparkContext.broadcast(model_file)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = documents.where(~is_long).mapInArrow(
        _count_whole(model), f"doc_id {id_type}, n_bytes long, n_tokens long")
    long = documents.where(is_long).select("*", *row_keys("doc_id", "text"))
    counts = (independent_pieces(long.select(*KEYS, "text").dropDuplicates(KEYS),
                                 token_boundaries(model), chunk, overlap)
              .mapInArrow(_count_pieces(model), f"{KEYS[0]} long, {KEYS[1]} long, n_tokens long")
              .groupBy(*KEYS).agg(F.sum("n_tokens").alias("n_tokens")))
    counted = short.unionByName(
        long.select("doc_id", "n_bytes", *KEYS).join(counts, KEYS).drop(*KEYS))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every document's tokens with the 32k sentence-piece vocabulary."""
    return counted_documents(load(spark, sf_dir, "documents", "doc_id", "text"),
                             read_vocabulary("piece_bpe_32k.model"))
