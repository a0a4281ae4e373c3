"""Phrases of two to five words that stand together more often than chance, per language.

A phrase's score is 1000 * a * n / (l * r), rounded down, for the cut that makes it
lowest: a counts the phrase, l and r its two parts and n all words of the language.

A part is never rarer than its phrase, so no phrase with a first or last word seen f
times scores above 1000 * n / f. Phrases therefore grow from the rarest words first.
Each round counts all phrases that begin or end with a word of the frontier, scores
those that do both, and compares the last score wanted with the bound of all words
outside. Languages it doesn't yet exceed go on with eight times as many words.

Only words seen often enough are followed, and longer phrases only through pairs seen
often enough. Tasks test that in bit maps whose chance hits cost time but change no
count. Counting joins equal phrases in each task before the shuffle.

Null texts count as empty and null languages as ``und``; ids are not read, so
repeated rows count each time. No text gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.plans.common import load
from queuecast.session import fresh_folder

LONGEST = 5
LEAST_COUNT = 100
TOP = 2_000
# Words in the first frontier for each phrase wanted, and how much later ones grow.
FIRST_WORDS = 8
GROWTH = 8

TOKENS_HELD = 2_000_000     # counted together by one task
WORDS_HELD = 500_000        # kept with their marks by one task
SLICE_BYTES = 4_000_000     # of a text, split into words at a time
MAP_BITS = (2**16, 2**28)   # fewest and most bits of a map, else 16 a key

_TOKENS = re.compile(rb"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+").findall
_BREAKS = {bytes([b]): 0 for b in b".,;:!?\n\x0b\x0c\r"}
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_COUNTED_SQL = "lang string, phrase string, n long"


class BitMap:
    """A set of 64-bit keys that may hold a few more keys than were put in."""

    def __init__(self, keys: DataFrame):
        """``keys`` has one long column, key; its bits come to the driver, at most MAP_BITS of them."""
        least, most = MAP_BITS
        size = min(max(least, 1 << (16 * keys.count()).bit_length()), most)
        at = F.col("key").bitwiseAND(F.lit(size - 1))
        set_ = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(size // 64, np.int64)
        self.bits[set_["at"].to_numpy()] = set_["bits"].to_numpy()

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], np.int64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & (len(self.bits) * 64 - 1)
        return (self.bits[at >> 6] >> (at & 63)) & 1 == 1


def _hash(text: bytes) -> int:
    """The 64-bit hash that Spark's xxhash64 gives, signed."""
    value = xxhash.xxh64_intdigest(text, 42)
    return value - (value >> 63 << 64)


def _pair_keys(left, right):
    """Key of two neighbouring words from their own keys."""
    return left ^ ((right << 1) | ((right >> 63) & 1))


class _Language:
    """Words of one language met by a task, and its texts as word numbers, not yet counted.

    Number 0 stands for a break between pieces of text.
    """

    def __init__(self, lang: bytes, followed: BitMap | None, frontier: BitMap | None):
        self.numbers = dict(_BREAKS)
        self.words = [b""]
        self.lang_key = _hash(lang)
        self.followed, self.frontier = followed, frontier
        self.keys = np.zeros(1, np.int64)
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        start, held = 0, 0
        while start < len(text):
            end = start + SLICE_BYTES
            while end < len(text) and text[end] not in b" \t\n":
                end += 1
            found = _TOKENS(text[start:end].lower())
            numbers = self.numbers
            for word in set(found).difference(numbers):
                numbers[word] = len(self.words)
                self.words.append(word)
            self.texts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
            held, start = held + len(found), end
        self.texts.append(np.zeros(1, np.int64))
        return held

    def counted_words(self) -> Iterator[tuple[str | None, int]]:
        counts = np.bincount(np.concatenate(self.texts), minlength=len(self.words))
        self.texts = []
        yield None, int(counts[1:].sum())
        for number in np.flatnonzero(counts[1:]) + 1:
            yield self.words[number].decode(), int(counts[number])

    def counted_phrases(self, pairs: BitMap | None) -> Iterator[tuple[str, int]]:
        """Pairs of followed words, or with ``pairs`` the longer phrases made of such pairs."""
        text = np.concatenate([*self.texts, np.zeros(LONGEST, np.int64)])
        self.texts = []
        new = [_hash(word) for word in self.words[len(self.keys):]]
        self.keys = np.concatenate([self.keys, np.array(new, np.int64) ^ self.lang_key])
        followed, inside = self.followed.has(self.keys), self.frontier.has(self.keys)
        followed[0] = inside[0] = False

        at = np.flatnonzero(followed[text[:-1]] & followed[text[1:]])
        phrase = text[at]  # number of the phrase so far that begins at each place
        links = None
        if pairs is not None:
            known = ~(inside[text[at]] | inside[text[at + 1]])  # pairs of common words were not counted
            known[~known] = pairs.has(_pair_keys(self.keys[text[at]], self.keys[text[at + 1]])[~known])
            at, phrase = at[known], phrase[known]
            links = np.zeros(len(text), bool)
            links[at] = True
        for size in range(2, 3 if pairs is None else LONGEST + 1):
            if size > 2:
                goes_on = links[at + size - 2]
                at, phrase = at[goes_on], phrase[goes_on]
            _, first, phrase, counts = np.unique(
                phrase * len(self.words) + text[at + size - 1],
                return_index=True, return_inverse=True, return_counts=True)
            if size == 2 and pairs is not None:
                continue
            starts = at[first]
            wanted = inside[text[starts]] | inside[text[starts + size - 1]]
            columns = [map(self.words.__getitem__, text[starts[wanted] + i].tolist()) for i in range(size)]
            yield from zip((b" ".join(words).decode() for words in zip(*columns)), counts[wanted].tolist())


def _counts(followed=None, frontier=None, pairs=None):
    """Counts (lang, phrase, n) of one task; words alone if nothing is followed yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [shared and shared.value for shared in (followed, frontier, pairs)]
        languages: dict[bytes, _Language] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in languages.items():
                if not texts.texts:
                    continue
                found = texts.counted_words() if followed is None else texts.counted_phrases(maps[2])
                while rows := [row for _, row in zip(range(200_000), found)]:
                    phrases, n = zip(*rows)
                    yield pa.record_batch([pa.array(list(repeat(lang.decode(), len(n)))),
                                           pa.array(phrases, pa.string()), pa.array(n, pa.int64())],
                                          schema=_COUNTED)

        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                lang = lang.as_py()
                if maps[1] is not None and _hash(lang) not in maps[1]:
                    continue  # this language is settled
                if lang not in languages:
                    languages[lang] = _Language(lang, *maps[:2])
                held += languages[lang].add(text.as_py()) + 1
                if held > TOKENS_HELD:
                    yield from counted()
                    held = 0
                    if sum(len(of.words) for of in languages.values()) > WORDS_HELD:
                        languages.clear()
        yield from counted()
    return run


def _summed(texts: DataFrame, *maps, least: int) -> DataFrame:
    """Counts over all texts, of phrases seen at least ``least`` times."""
    shared = [texts.sparkSession.sparkContext.broadcast(map_) for map_ in maps]
    return (texts.mapInArrow(_counts(*shared), _COUNTED_SQL)
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | F.col("phrase").isNull()))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _key(word: Column, lang: Column) -> Column:
    return F.xxhash64(word).bitwiseXOR(F.xxhash64(lang))


def floor_score(a: str, n: str, left: str, right: str) -> Column:
    """1000 * a * n / (left * right), rounded down; exact although products pass 64 bits."""
    a, n, left, right = (f"cast({x} as decimal(17, 0))" for x in (a, n, left, right))
    return F.expr(f"({a} * {n} * 1000bd) div ({left} * {right})")


def _frontiers(words: DataFrame, wanted: int) -> DataFrame:
    """Per language the count up to which words are in the frontier, and whether that is all of them.

    The limit is one below a power of two, so that no list of words has to be sorted.
    """
    sizes = words.groupBy("lang", F.length(F.bin("n")).alias("bits")).count()
    so_far = F.sum("count").over(Window.partitionBy("lang").orderBy("bits"))
    enough = F.min(F.when(F.col("so_far") >= wanted, F.col("bits")))
    return (sizes.withColumn("so_far", so_far)
            .groupBy("lang").agg(F.max("bits").alias("most"), enough.alias("enough"))
            .select("lang", F.expr("shiftleft(1L, coalesce(enough, most)) - 1").alias("limit"),
                    F.expr("coalesce(enough, most) = most").alias("is_all")))


def _scored(counts: DataFrame, totals: DataFrame, frontier: DataFrame) -> DataFrame:
    """Phrases that begin and end in the frontier, scored, without those inside equally frequent longer ones.

    ``counts`` holds (lang, phrase, n) of single words and of phrases with an end in the frontier.
    """
    def part(begin, length) -> Column:
        return F.array_join(F.slice("words", begin, length), " ")

    longer = counts.select("lang", "n", F.split("phrase", " ").alias("words"))
    size = F.size("words")
    inside = (longer.where(size > 2)
              .select("lang", "n", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1)))
                      .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer_n")))
    ends = frontier.select("lang", F.col("phrase").alias("end"))
    found = (counts.withColumn("words", F.split("phrase", " ")).where(size > 1)
             .withColumn("end", F.col("words")[0]).join(ends, ["lang", "end"], "left_semi")
             .withColumn("end", F.element_at("words", -1)).join(ends, ["lang", "end"], "left_semi")
             .join(inside, ["lang", "phrase"], "left")
             .where("longer_n is null or longer_n < n").drop("longer_n", "end"))
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words",
                        F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, size - F.col("k")).alias("right"))
    of_left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    lowest = (cuts.join(of_left, ["lang", "left"]).join(of_right, ["lang", "right"]).join(totals, "lang")
              .withColumn("score", floor_score("a", "total", "l", "r"))
              .groupBy("lang", "phrase", "a", "total")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    return lowest.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"),
                         F.col("total").alias("n"), F.col("cut.score").alias("score"))


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST_COUNT,
                 first_words: int = FIRST_WORDS, growth: int = GROWTH) -> DataFrame:
    """The ``top`` phrases of each language (lang, rank, phrase, a, l, r, n, score) in documents (lang, text)."""
    spark = documents.sparkSession
    folder = fresh_folder(spark, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = _stored(_summed(texts, least=least), f"{folder}/words")
    totals = words.where("phrase is null").select("lang", F.col("n").alias("total"))
    words = words.where("phrase is not null")

    results, number, wanted = [], 0, top * first_words
    while not words.isEmpty():
        path = f"{folder}/{number}"
        limits = _stored(_frontiers(words, wanted), f"{path}-limits")
        frontier = words.join(limits, "lang").where("n <= limit")
        word_key, lang = _key(F.col("phrase"), F.col("lang")).alias("key"), F.col("lang")
        followed = BitMap(words.select(word_key))
        inside = BitMap(frontier.select(word_key).union(limits.select(F.xxhash64(lang))))
        pairs = _stored(_summed(texts, followed, inside, least=least), f"{path}-pairs")
        ends = F.split("phrase", " ")
        keys = pairs.select(_key(ends[0], lang).alias("left"), _key(ends[1], lang).alias("right"))
        pair_map = BitMap(keys.select(F.expr(
            "left ^ (shiftleft(right, 1) | shiftrightunsigned(right, 63))").alias("key")))
        longer = _stored(_summed(texts, followed, inside, pair_map, least=least), f"{path}-longer")

        best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = _stored(
            _scored(words.unionByName(pairs).unionByName(longer), totals, frontier)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top), f"{path}-ranked")
        # A phrase outside has an end seen more than ``limit`` times.
        reached = ranked.where(F.col("rank") == top).select("lang", "score")
        open_ = (limits.where("not is_all").join(totals, "lang").join(reached, "lang", "left")
                 .where("score is null or score <= total * 1000bd div (limit + 1)").select("lang"))
        open_ = _stored(open_, f"{path}-open")
        results.append(ranked.join(open_, "lang", "left_anti"))
        words = words.join(open_, "lang", "left_semi")
        number, wanted = number + 1, wanted * growth
    if not results:
        results = [words.selectExpr("lang", "phrase", "n a", "n l", "n r", "n", "n score", "1 rank")]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language over all documents."""
    return collocations(load(spark, sf_dir, "documents", "lang", "text"))
