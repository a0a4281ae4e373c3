"""Benchmark passages leaked into documents, found through shared q-grams.

Texts are compared on letters and digits only, in lower case. By the q-gram
lemma, a document region within k edits of a passage of m characters shares at
least m - q + 1 - k*q of its q-grams, on diagonals at most k apart. Hits are
counted in overlapping diagonal bands; bands that reach the bound are verified
by a banded edit-distance alignment of the whole passage.

Items are searched whole, those longer than ``PASSAGE_CHARS`` in half-overlapping
passages, and besides in short parts of ``PART_CHARS`` that start every
``PART_STEP`` characters, so excerpts from anywhere in an item are found too.
Short items with many allowed edits for their length are searched by shorter
q-grams, so that the bound stays positive. Items shorter than a q-gram are found
as whole words only.

Items below ``IDENTIFYING_CHARS``, such as "42" or "yes", are common in texts
that never saw the benchmark: they are listed where they are found, but no
document is dropped for them. Null texts and items without letters or digits
match nothing; repeated rows and null ids keep their own rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from queuecast.llm.rows import record_batches
from queuecast.plans.common import load

Q = 10
SHORT_Q = 6  # where the allowed edits could touch every q-gram of length Q
EDIT_SHARE = 0.08  # edits allowed per passage character
PASSAGE_CHARS = 240
IDENTIFYING_CHARS = 25  # fewer letters and digits do not tell a passage from common words
PART_CHARS = 64
PART_STEP = 16
# Benchmark text searched in one pass over the documents; a larger benchmark
# takes several passes, so what is broadcast stays below this size.
BLOCK_CHARS = 16_000_000

_KEPT = bytes(c for c in range(256) if c >= 128 or chr(c).isalnum())
_DROPPED = bytes(c for c in range(256) if c not in _KEPT)
_WORD = re.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


def letters(text: str) -> bytes:
    """Lower-cased UTF-8 of the text's letters and digits."""
    return text.lower().encode().translate(None, _DROPPED)


def words(text: str) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return _WORD.findall(text.lower())


def qgram_hashes(data: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the ``q`` bytes, 4 to 12, starting at each position."""
    if len(data) < q:
        return np.zeros(0, dtype=np.uint64)
    four = np.zeros(len(data) - 3, dtype=np.uint64)
    for shift in range(4):
        four |= data[shift:len(data) - 3 + shift].astype(np.uint64) << np.uint64(8 * shift)
    count, middle = len(data) - q + 1, min(4, q - 4)
    mixed = (four[:count] | four[middle:middle + count] << np.uint64(32)) * _MIX
    return (mixed ^ (mixed >> np.uint64(29)) ^ four[q - 4:q - 4 + count]) * _MIX


def allowed_edits(data: bytes) -> int:
    """Edits within which a passage still counts as found."""
    return int(EDIT_SHARE * len(data))


class Passage(NamedTuple):
    """Letters of a benchmark item to search for; parts matter only where no longer passage of the item is found."""

    item: int
    item_id: object
    data: bytes
    is_part: bool = False
    words: tuple[str, ...] = ()  # of an item shorter than a q-gram


def _pieces(data: bytes, size: int, step: int) -> list[bytes]:
    last = max(0, len(data) - size)
    return [data[start:start + size] for start in sorted({*range(0, last, step), last})]


def passages(item: int, item_id: object, text: str) -> list[Passage]:
    """The whole item or, if it is long, half-overlapping passages of it; then its short parts."""
    data = letters(text)
    if len(data) < Q:
        return [Passage(item, item_id, data, words=tuple(found))] if (found := words(text)) else []
    found = [Passage(item, item_id, piece) for piece in _pieces(data, PASSAGE_CHARS, PASSAGE_CHARS // 2)]
    if len(data) > PART_CHARS:
        found += [Passage(item, item_id, piece, True) for piece in _pieces(data, PART_CHARS, PART_STEP)]
    return found


def aligned_distance(passage: bytes, region: bytes, limit: int) -> int:
    """Fewest edits that turn ``passage`` into some part of ``region``, or limit + 1."""
    a, b = np.frombuffer(passage, np.uint8), np.frombuffer(region, np.uint8)
    row = np.zeros(len(b) + 1, dtype=np.int32)  # the part may start anywhere
    steps = np.arange(len(b) + 1, dtype=np.int32)
    for i, letter in enumerate(a):
        changed = np.empty_like(row)
        changed[0] = i + 1
        changed[1:] = np.minimum(row[:-1] + (b != letter), row[1:] + 1)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > limit:
            return limit + 1
    return int(row.min())


class PassageIndex:
    """The q-grams of a block of benchmark passages, all of one length."""

    def __init__(self, items: list[Passage], q: int = Q):
        self.items, self.q = items, q
        self.edits = [allowed_edits(item.data) for item in items]
        # Not positive only for items without a q-gram, which are found by their words.
        self.needed = [len(item.data) - q + 1 - q * edits for item, edits in zip(items, self.edits, strict=True)]
        hashes = [qgram_hashes(np.frombuffer(item.data, np.uint8), q) for item in items]
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        at = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, int)])
        every = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes, self.owner, self.at = every[order], owner[order], at[order]
        self.present = np.zeros(2**_FILTER_BITS, dtype=bool)
        self.present[every >> np.uint64(64 - _FILTER_BITS)] = True
        self.short: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for i, item in enumerate(items):
            if item.words:
                self.short[item.words].append(i)
        self.short_sizes = {len(phrase) for phrase in self.short}

    def short_matches(self, text: str) -> list[tuple[int, int]]:
        """(passage, 0 edits) of the items shorter than a q-gram whose words follow one another in the text."""
        found = words(text)
        return [(i, 0) for size in self.short_sizes
                for phrase in self.short.keys() & set(zip(*(found[start:] for start in range(size)), strict=False))
                for i in self.short[phrase]]

    def matches(self, data: bytes, places: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int]]:
        """(passage, edits) of the passages of at least a q-gram found in one document's letters.

        ``places`` are the positions whose q-gram passed the filter, ``hashes`` their hashes.
        """
        found: list[tuple[int, int]] = []
        low = np.searchsorted(self.hashes, hashes, "left")
        counts = np.searchsorted(self.hashes, hashes, "right") - low
        places, low, counts = places[counts > 0], low[counts > 0], counts[counts > 0]
        if not len(places):
            return found
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place = np.repeat(places, counts)
        owner, diagonal = self.owner[entry], place - self.at[entry]
        order = np.lexsort((diagonal, owner))
        owner, diagonal = owner[order], diagonal[order]
        seen: set[int] = set()
        borders = np.flatnonzero(np.diff(owner)) + 1
        for start, end in zip([0, *borders], [*borders, len(owner)], strict=True):
            i = int(owner[start])
            passage = self.items[i]
            if end - start < self.needed[i] or passage.is_part and passage.item in seen:
                continue
            # Overlapping bands: one starts at every diagonal that has a hit.
            lines, edits = diagonal[start:end], self.edits[i]
            votes = np.searchsorted(lines, lines + 2 * edits, "right") - np.arange(len(lines))
            item, reached = passage.data, -1
            for line in np.unique(lines[votes >= self.needed[i]]):
                if line <= reached:
                    continue
                begin = max(0, int(line) - edits)
                reached = int(line) + edits
                distance = aligned_distance(item, data[begin:int(line) + len(item) + 3 * edits], edits)
                if distance <= edits:
                    found.append((i, distance))
                    seen.add(passage.item)
                    break
        return found


def needs_short_grams(passage: Passage) -> bool:
    """Whether the allowed edits could leave no q-gram of length ``Q`` of the passage whole."""
    return Q <= len(passage.data) < Q * (allowed_edits(passage.data) + 1)


@lru_cache(maxsize=2)
def _indexes(items: tuple[Passage, ...]) -> list[PassageIndex]:
    """The passages by the length of the q-grams that they are searched with."""
    usual = [item for item in items if not needs_short_grams(item)]
    short = [item for item in items if needs_short_grams(item)]
    return [PassageIndex(part, q) for part, q in ((usual, Q), (short, SHORT_Q)) if part]


def _found_in_batch(index: PassageIndex, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(row, matches) of each text that holds a passage, hashing many texts at once."""
    q, held, size = index.q, [], 0
    for row in range(len(texts)):
        data = letters(texts[row].as_py() or "")
        held.append((row, data))
        size += len(data) + q
        if size > 500_000 or row == len(texts) - 1:
            joined = np.frombuffer(b"".join(data + bytes(q) for _, data in held), np.uint8)
            hashes = qgram_hashes(joined, q)
            passed = np.flatnonzero(index.present[hashes >> np.uint64(64 - _FILTER_BITS)])
            start = 0
            for number, data in held:
                low, high = np.searchsorted(passed, (start, start + len(data)))
                places = passed[low:high]
                matches = index.matches(data, places - start, hashes[places]) if high > low else []
                if index.short:
                    matches += index.short_matches(texts[number].as_py() or "")
                if matches:
                    yield number, matches
                start += len(data) + q
            held, size = [], 0


def _matches(items):
    schema = pa.schema([("row", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexes(items.value)
        for batch in batches:
            found = [(row, index.items[i].item_id, edits) for index in indexes
                     for row, matches in _found_in_batch(index, batch.column(batch.num_columns - 1))
                     for i, edits in matches]
            for part in record_batches(found, schema):
                yield pa.record_batch([*(c.take(part.column(0)) for c in batch.columns[:-1]), *part.columns[1:]],
                                      names=[*batch.schema.names[:-1], "item_id", "edits"])
    return run


def _clean(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexes(items.value)
        for batch in batches:
            leaked = [row for index in indexes for row, _ in _found_in_batch(index, batch.column("text"))]
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[leaked] = False
            yield batch.filter(pa.array(keep))
    return run


def _blocks(benchmark: DataFrame, least: int = 1) -> Iterator[tuple]:
    """Passages of items with at least so many letters, in blocks of bounded size, streamed through the driver."""
    block, size = [], 0
    for number, row in enumerate(benchmark.where("text is not null").select("item_id", "text").toLocalIterator()):
        for passage in passages(number, *row) if len(letters(row[1])) >= least else []:
            block.append(passage)
            size += len(passage.data)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for each benchmark item found in a document (doc_id, text)."""
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, edits int"
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark):
        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(
            _matches(spark.sparkContext.broadcast(block)), schema))
    return found.groupBy("doc_id", "item_id").agg({"edits": "min"}).withColumnRenamed("min(edits)", "edits")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage.

    Items of fewer than ``IDENTIFYING_CHARS`` letters and digits remove no document.
    """
    for block in _blocks(benchmark, IDENTIFYING_CHARS):
        documents = documents.mapInArrow(
            _clean(documents.sparkSession.sparkContext.broadcast(block)), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the edits in what was found of it."""
    return leaked_passages(load(spark, sf_dir, "documents", "doc_id", "text"),
                           load(spark, sf_dir, "benchmark", "item_id", "text"))
