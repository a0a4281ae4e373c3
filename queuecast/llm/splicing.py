"""Cutting huge documents where an encoder's own boundaries agree.

A document longer than one chunk is cut into overlapping chunks. Each chunk is
segmented on its own, from an arbitrary starting point, and reports the stable
boundaries it found inside the overlaps. Where two neighbours report the same
boundary, both segmentations have resynchronised and the text can be cut
there: encoding the pieces one by one then gives what encoding the whole text
would. Documents with a border where no boundary agrees are tried again with
chunks and overlaps eight times as long, until one chunk holds the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.rows import BATCH_CHARS, KEYS, checkpointed, record_batches, strings

# boundaries(text, is_end): offsets at which the text may be cut; those that
# could move if more text followed are left out unless is_end.
Boundaries = Callable[[str, bool], list[int]]

_KEY_FIELDS = [(key, pa.int64()) for key in KEYS]
_CHUNK = pa.schema([*_KEY_FIELDS, ("n", pa.int32()), ("start", pa.int64()),
                    ("is_end", pa.bool_()), ("text", pa.string())])
_CHUNK_SQL = f"{KEYS[0]} long, {KEYS[1]} long, n int, start long, is_end boolean, text string"
_MARK = pa.schema([*_KEY_FIELDS, ("n", pa.int32()), ("is_end", pa.bool_()),
                   ("heads", pa.list_(pa.int64())), ("tails", pa.list_(pa.int64()))])
_MARK_SQL = (f"{KEYS[0]} long, {KEYS[1]} long, n int, is_end boolean, "
             "heads array<long>, tails array<long>")
_PIECE = pa.schema([*_KEY_FIELDS, ("n", pa.int32()), ("text", pa.string())])
_PIECE_SQL = f"{KEYS[0]} long, {KEYS[1]} long, n int, text string"


def _chunks(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for i in range(batch.num_rows):
                    text = batch.column(2)[i].as_py() or ""
                    for n, start in enumerate(range(0, max(len(text), 1), chunk)):
                        end = start + chunk + overlap
                        yield a[i], b[i], n, start, start + chunk >= len(text), text[start:end]
        yield from record_batches(rows(), _CHUNK, lambda row: len(row[5]) + 50, BATCH_CHARS)
    return run


def _marks(boundaries: Boundaries, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                a, b, n, start, is_end = (batch.column(i).to_pylist() for i in range(5))
                for i, text in enumerate(strings(batch.column(5))):
                    found = boundaries(text, is_end[i])
                    yield (a[i], b[i], n[i], is_end[i],
                           [start[i] + x for x in found if x < overlap and n[i]],
                           [start[i] + x for x in found if x >= chunk and not is_end[i]])
        yield from record_batches(rows(), _MARK, limit=1000)
    return run


def _splices(documents: DataFrame, boundaries: Boundaries, chunk: int,
             overlap: int) -> DataFrame:
    """One row per chunk: the offset at which its document is cut after it."""
    marks = (documents.mapInArrow(_chunks(chunk, overlap), _CHUNK_SQL)
             .repartition(*KEYS, "n")
             .mapInArrow(_marks(boundaries, chunk, overlap), _MARK_SQL))
    following = F.lead("heads").over(Window.partitionBy(*KEYS).orderBy("n"))
    borders = checkpointed(marks.withColumn("next_heads", following).select(
        *KEYS, "is_end", F.array_min(F.array_intersect("tails", "next_heads")).alias("splice")))
    failed = borders.where("splice is null and not is_end").select(*KEYS).distinct()
    if failed.isEmpty():
        return borders
    again = documents.join(failed, KEYS, "left_semi")
    return (borders.join(failed, KEYS, "left_anti")
            .unionByName(_splices(again, boundaries, 8 * chunk, 8 * overlap)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            a, b, cuts = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for i in range(batch.num_rows):
                text, start = batch.column(2)[i].as_py() or "", 0
                for n, end in enumerate([*(cuts[i] or []), len(text)]):
                    yield a[i], b[i], n, text[start:end]
                    start = end
    yield from record_batches(rows(), _PIECE, lambda row: len(row[3]) + 50, BATCH_CHARS)


def independent_pieces(documents: DataFrame, boundaries: Boundaries, chunk: int,
                       overlap: int) -> DataFrame:
    """Pieces (row keys, n, text) of each document that can be encoded on their own.

    ``documents`` has the two row keys and ``text``, without repeated rows. The
    pieces are spread over the cluster, also those of one document.
    """
    cuts = (_splices(documents, boundaries, chunk, overlap)
            .groupBy(*KEYS).agg(F.array_sort(F.collect_set("splice")).alias("cuts")))
    return (documents.select(*KEYS, "text").join(cuts, KEYS)
            .mapInArrow(_cut, _PIECE_SQL)
            .repartition(*KEYS, "n"))
