"""Removal of long passages that documents repeat, found by recompression.

Words are named by hashes, then rounds of recompression replace double words
and pairs of neighbours by new names. A name depends only on what it covers
and on a few words around it, so equal passages get equal symbols except at
their ends, in every task and without a shared dictionary. Of the symbols inside
each window of ``WINDOW`` words, the one with the smallest name (taken with the
words around it) represents the window. Windows whose representative occurs
once in the corpus are unique; the others are verified by comparing the whole
window.

Null texts have no words. Null or repeated ids and repeated rows keep their own
rows; repeated rows count as repeating one another. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.rows import KEYS, record_batches, row_keys
from queuecast.plans.common import load

WINDOW = 35  # consecutive words
CONTEXT = 8  # words to either side that decide where a symbol starts
# Shared symbols are broadcast as a bit set of this fixed size (16 MB). When it
# fills up, more windows are compared in full; the result stays the same.
FILTER_BITS = 27
BLOCK_BYTES = 2_000_000  # text handled at once

_BASE = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)
_INVERSE = np.array([pow(int(base), -1, 2**64) for base in _BASE], dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NEXT_WORDS = re.compile(rb"(?:[\t-\r ]*+[^\t-\r ]++){0,%d}" % (WINDOW - 1))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(32)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    values = np.full(max(1, count), base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def word_names(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name per word, and the position at which each word starts."""
    letters = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[letters]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, lengths)
    values = np.where(inside, letters.astype(np.uint64) + np.uint64(1), np.uint64(0))[starts[0]:]
    values *= _powers(_BASE[0], int(lengths.max()))[place]
    return _mixed(np.add.reduceat(values, starts - starts[0])), starts


def symbol_starts(names: np.ndarray) -> np.ndarray:
    """Words at which a symbol starts after one round over double words and two over pairs."""
    start = np.arange(len(names))

    def merge(names: np.ndarray, start: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace symbols i and i + 1 by one wherever joined[i]; no symbol is joined twice."""
        named = names.copy()
        at = np.flatnonzero(joined)
        named[at] = _mixed(names[at] * _BASE[1] + names[at + 1])
        kept = np.ones(len(names), dtype=bool)
        kept[at + 1] = False
        return named[kept], start[kept]

    same = np.concatenate([[False], names[1:] == names[:-1], [False]])
    names, start = merge(names, start, (same[1:-1] & ~same[:-2] & ~same[2:]))
    for bit in (7, 19):
        # Each name is a left or a right part; a left one joins a right one after it.
        right = (names >> np.uint64(bit) & np.uint64(1)).astype(bool)
        names, start = merge(names, start, ~right[:-1] & right[1:])
    return start


def _spans(names: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of each run of ``size`` names."""
    powers = _powers(_BASE[base], len(names))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(names * powers, dtype=np.uint64)])
    return _mixed((sums[size:] - sums[:-size]) * _powers(_INVERSE[base], len(names))[:len(names) - size + 1])


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[:len(values) - size + width], values[size - width:]) if width < size else values


def representatives(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The representative of every window, and the value of every symbol that may be one."""
    largest = np.uint64(2**64 - 1)
    values = np.full(len(names), largest)
    start = symbol_starts(names)
    start = start[(start >= CONTEXT) & (start <= len(names) - CONTEXT)]
    values[start] = _spans(names, 2 * CONTEXT, 0)[start - CONTEXT]
    inner = values[CONTEXT:len(names) - CONTEXT + 1]
    return _sliding(inner, WINDOW - 2 * CONTEXT + 1, np.minimum)[:len(names) - WINDOW + 1], values


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Texts gathered into blocks: (row keys, first word) per part, word names, and the windows' parts.

    Long texts are cut into parts that share the words that windows across the cut need.
    """
    def parts():
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(batch.num_rows):
                data, start, first = (batch.column(2)[i].as_py() or "").encode(), 0, 0
                while start < len(data):
                    end = start + BLOCK_BYTES
                    while end < len(data) and not _SPACE[data[end]]:
                        end += 1
                    stop = _NEXT_WORDS.match(data, end).end() if end < len(data) else len(data)
                    yield (a[i], b[i], first), data[start:stop]
                    if end < len(data):
                        first += len(data[start:end].split())
                    start = end
    held, size = [], 0
    for part in parts():
        held.append(part)
        size += len(part[1])
        if size >= BLOCK_BYTES:
            yield _named(held)
            held, size = [], 0
    if held:
        yield _named(held)


def _named(held: list[tuple]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    names, starts = word_names(b"\n".join(data for _, data in held))
    ends = np.cumsum([len(data) + 1 for _, data in held])
    last = np.searchsorted(starts, ends)  # end of each part, in words
    owner = np.repeat(np.arange(len(held)), np.diff(last, prepend=0))
    windows = np.arange(max(0, len(names) - WINDOW + 1))
    whole = owner[windows] == owner[windows + WINDOW - 1]
    first = np.concatenate([[0], last[:-1]])
    return [part for part, _ in held], names, np.where(whole, owner[windows], -1), first


def _symbol_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, names, owner, _ in _blocks(batches):
        if not (owner >= 0).any():
            continue
        chosen, values = representatives(names)
        chosen = np.where(owner >= 0, chosen, np.uint64(0))
        # A symbol counts if it represents some window: the largest choice among those that hold it.
        reach = WINDOW - 2 * CONTEXT
        padded = np.concatenate([np.zeros(reach, np.uint64), chosen, np.zeros(reach, np.uint64)])
        highest = _sliding(padded, reach + 1, np.maximum)
        inner = values[CONTEXT:CONTEXT + len(highest)]
        found, count = np.unique(inner[inner == highest[:len(inner)]], return_counts=True)
        yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(count)], names=["symbol", "count"])


def _bit_slice(key: tuple, table: pa.Table) -> pa.Table:
    bits = np.zeros(2**(FILTER_BITS - 8), dtype=bool)
    bits[(table.column("symbol").to_numpy() & (2**FILTER_BITS - 1)) >> 8] = True
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int64()), "bits": [np.packbits(bits).tobytes()]})


def _shared_symbols(texts: DataFrame) -> np.ndarray:
    """Bit set, by the lowest bits of their names, of symbols that occur more than once."""
    shared = (texts.mapInArrow(_symbol_counts, "symbol long, count long")
              .groupBy("symbol").agg(F.sum("count").alias("count")).where("count > 1").select("symbol"))
    slices = (shared.withColumn("slice", F.col("symbol").bitwiseAND(F.lit(255)))
              .groupBy("slice").applyInArrow(_bit_slice, "slice long, bits binary").collect())
    bits = np.zeros((256, 2**(FILTER_BITS - 8) // 8), dtype=np.uint8)
    for row in slices:
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


_CANDIDATE = f"{KEYS[0]} long, {KEYS[1]} long, first int, last int, name long, check int, known boolean"


def _candidates(shared):
    """Windows with a shared representative.

    Those repeated within a block are already known to be repeats: they leave
    as ranges, and one row for each distinct window tells other tasks of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for parts, names, owner, first_word in _blocks(batches):
            at = np.flatnonzero(owner >= 0)
            if not len(at):
                continue
            symbol = representatives(names)[0][at]
            place = (symbol & np.uint64(2**FILTER_BITS - 1)) >> np.uint64(8)
            byte = bits[(symbol & np.uint64(255)).astype(np.int64), (place >> np.uint64(3)).astype(np.int64)]
            at = at[(byte >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)]
            if not len(at):
                continue
            name, check = _spans(names, WINDOW, 0)[at], _spans(names, WINDOW, 1)[at] >> np.uint64(33)
            _, one, which, count = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
            known = count[which] > 1
            new_range = known & ~(np.concatenate([[False], known[:-1]]) & (np.diff(at, prepend=-9) == 1)
                                  & (np.diff(owner[at], prepend=-9) == 0))
            ends = known & ~np.concatenate([known[1:] & ~new_range[1:], [False]])
            teller = np.zeros(len(at), dtype=bool)
            teller[one[count > 1]] = True
            teller &= ~new_range  # the first window of a range tells of itself
            rows = np.concatenate([np.flatnonzero(~known), np.flatnonzero(new_range), np.flatnonzero(teller)])
            last = np.concatenate([at[~known], at[ends], at[teller] - 1])
            part = owner[at[rows]]
            shift = np.array([p[2] for p in parts])[part] - first_word[part]
            a, b = (np.array([p[i] for p in parts], dtype=np.int64)[part] for i in (0, 1))
            columns = [a, b, (at[rows] + shift).astype(np.int32), (last + shift).astype(np.int32),
                       name[rows].view(np.int64), check[rows].astype(np.int32), known[rows]]
            whole = pa.record_batch([pa.array(c) for c in columns],
                                    names=[*KEYS, "first", "last", "name", "check", "known"])
            for start in range(0, len(rows), 50_000):
                yield whole.slice(start, 50_000)
    return run


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(row keys, first, last): ranges of window starts whose words also start elsewhere.

    ``texts`` has the two row keys and ``text``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_shared_symbols(texts))
    same = Window.partitionBy("name", "check")
    return (texts.mapInArrow(_candidates(shared), _CANDIDATE)
            .withColumn("count", F.count("*").over(same))
            .where("(known or count > 1) and last >= first").select(*KEYS, "first", "last"))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])

    def rows():
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for i in range(batch.num_rows):
                words = (batch.column(1)[i].as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, dtype=np.int32)
                ranges = batch.column(2)[i].values
                if ranges is not None and len(ranges):
                    np.add.at(change, ranges.field("first").to_numpy(), 1)
                    np.add.at(change, ranges.field("last").to_numpy() + WINDOW, -1)
                    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    text = b" ".join([words[j] for j in kept.tolist()])
                    yield ids[i], len(words), len(words) - len(kept), text.decode()
                else:
                    yield ids[i], len(words), 0, b" ".join(words).decode()
    yield from record_batches(rows(), schema, lambda row: len(row[3]) + 50, 8_000_000)


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document (doc_id, text)."""
    keyed = documents.select("doc_id", "text", *row_keys("doc_id", "text"))
    ranges = (repeated_windows(keyed.select(*KEYS, "text")).groupBy(*KEYS)
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    return (keyed.join(ranges, KEYS, "left").select("doc_id", "text", "ranges")
            .mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once in the corpus."""
    kept = without_repeats(load(spark, sf_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
