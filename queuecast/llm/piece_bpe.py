"""Sentence-piece BPE: token ids of whole documents, and the texts they decode to.

The words a batch of texts holds for the first time are encoded together, as
one flat array of symbols. In every round each word finds the lowest rank of
its neighbouring pairs and merges it, leftmost first, all words at once; merged
symbols are closed up and finished words leave, until no pair remains.

Documents longer than one chunk are cut where no token can reach across, and
their pieces are encoded in parallel.

Null texts count as empty and give the end token alone; null or repeated ids
and repeated rows each keep their own output row; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.byte_bpe import read_vocabulary
from queuecast.llm.rows import BATCH_CHARS, KEYS, record_batches, row_keys, strings
from queuecast.llm.token_counts import processor
from queuecast.plans.common import load

CHUNK_CHARS = 65_536
# Words kept with their ids by each Python process before it starts anew.
WORDS_HELD = 300_000
# Characters of texts split into words at a time.
CHARS_AT_ONCE = 1_000_000

MARK = "▁"  # how the vocabulary writes a space
NO_PAIR = np.iinfo(np.int32).max

_DIGEST = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string())])
_DIGEST_SQL = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class PieceEncoder:
    """Encodes words by the pieces and scores of a BPE model with byte fallback."""

    def __init__(self, model_file: bytes):
        model = processor(model_file)
        ids = range(len(model))
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        self.end_id = model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.size = len(model)
        # Pieces of equal score share a rank, and the leftmost of their pairs is merged first.
        ranks = {score: rank for rank, score in
                 enumerate(sorted({model.get_score(i) for i in pieces.values()}, reverse=True))}

        self.char_ids = np.full(0x110000, -1, np.int64)
        neighbours = set()
        pairs = []
        for piece, merged in pieces.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = merged
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                if piece[:cut] in pieces and piece[cut:] in pieces:
                    pairs.append((pieces[piece[:cut]] * self.size + pieces[piece[cut:]],
                                  ranks[model.get_score(merged)], merged))
        if any(right == MARK != left for left, right in neighbours):
            raise ValueError("the vocabulary holds tokens that reach from one word into the next")
        self.neighbours = neighbours
        self.neighbour_codes = np.array(sorted(ord(a) << 32 | ord(b) for a, b in neighbours))
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(sorted(pairs)).T.copy()

        self.words = re.compile(f"{self._run_pattern(pieces, model)}{MARK}*[^{MARK}]+|{MARK}+").findall

        self.decoded = np.array([b"" if i in special else model.id_to_piece(i).replace(MARK, " ").encode()
                                 for i in ids], object)
        self.decoded[self.byte_ids] = [bytes([b]) for b in range(256)]
        self.written = np.array([str(i) for i in ids], object)
        self._forget()

    def _run_pattern(self, pieces: dict[str, int], model) -> str:
        """Cuts long runs of spaces, which would merge one by one.

        When all pieces of several spaces rank alike and last, a run grows from the
        left, so it may be cut after each longest piece if one more space follows.
        """
        runs = [piece for piece in pieces if piece.startswith(2 * MARK)]
        scores = {model.get_score(pieces[piece]) for piece in runs}
        if (len(scores) != 1 or any(piece.strip(MARK) for piece in runs)
                or scores != {min(model.get_score(i) for i in pieces.values())}):
            return ""
        longest = max(runs, key=len)
        is_cut = list(self.merged([2 * longest])[0]) == 2 * [pieces[longest]]
        return f"{longest}(?={MARK})|" if is_cut else ""

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; NO_PAIR where the two don't merge."""
        keys = left * self.size + right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        merges = (self.pair_keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(merges, self.pair_ranks[found], NO_PAIR), self.pair_ids[found]

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, one after another, and how many each word has."""
        codes = _codes("".join(words))
        lengths = np.array([len(word) for word in words])
        word_of = np.repeat(np.arange(len(words)), lengths)
        # Characters without a piece never merge; they are held as negative numbers.
        result = np.where(self.char_ids[codes] >= 0, self.char_ids[codes], -1 - codes)
        is_left = np.ones(len(result), bool)

        symbols, origin = result.copy(), np.arange(len(result))
        beside = codes[:-1] << 32 | codes[1:]
        found = np.minimum(np.searchsorted(self.neighbour_codes, beside), len(self.neighbour_codes) - 1)
        linked = (self.neighbour_codes[found] == beside) & (word_of[:-1] == word_of[1:])
        part = np.concatenate([[0], np.cumsum(~linked)])  # stretches that merge on their own
        rank = self._ranks_at(np.arange(len(symbols)), symbols, part)
        while True:
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(starts, append=len(part))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = lowest < NO_PAIR
            if not open_.any():
                break
            if not open_.all():
                symbols, origin, part, rank, lowest = (
                    values[open_] for values in (symbols, origin, part, rank, lowest))
            at = self._leftmost_merges(symbols, part, rank, lowest)
            symbols[at] = result[origin[at]] = self._pairs(symbols[at], symbols[at + 1])[1]
            is_left[origin[at + 1]] = False
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            new = (np.cumsum(stays) - 1)[at]
            symbols, origin, part, rank = (values[stays] for values in (symbols, origin, part, rank))
            changed = np.concatenate([new, new[new > 0] - 1])
            rank[changed] = self._ranks_at(changed, symbols, part)
        return self._with_bytes(result[is_left], word_of[is_left], len(words))

    def _ranks_at(self, at: np.ndarray, symbols: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each position."""
        after = np.minimum(at + 1, len(symbols) - 1)
        inside = (after > at) & (part[at] == part[after])
        return np.where(inside, self._pairs(symbols[at], symbols[after])[0], NO_PAIR)

    def _leftmost_merges(self, symbols, part, rank, lowest) -> np.ndarray:
        """Where to merge now: the lowest pairs of each part, as far as merging them
        one by one from the left would not bring up a pair that goes before the next."""
        hit = np.flatnonzero(rank == lowest)
        first = np.diff(hit, prepend=-2) > 1
        run_start = np.maximum.accumulate(np.where(first, hit, 0))
        at = hit[(hit - run_start) % 2 == 0]  # of overlapping pairs, every second one

        merged = self._pairs(symbols[at], symbols[at + 1])[1]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = symbols[before]
        touches = np.diff(at, prepend=-9) == 2
        left[touches] = merged[np.flatnonzero(touches) - 1]
        has_left, has_right = (at > 0) & (part[before] == part[at]), (after > at + 1) & (part[after] == part[at])
        goes_first = ((has_left & (self._pairs(left, merged)[0] <= lowest[at]))
                      | (has_right & (self._pairs(merged, symbols[after])[0] <= lowest[at])))
        earlier = np.cumsum(goes_first) - goes_first
        part_start = np.diff(part[at], prepend=-1) != 0
        return at[earlier == np.maximum.accumulate(np.where(part_start, earlier, 0))]

    def _with_bytes(self, ids, word_of, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Spell the characters that have no piece as bytes."""
        codes = -1 - ids[ids < 0]
        if len(codes):
            sizes = np.ones(len(ids), np.int64)
            sizes[ids < 0] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            ids, word_of = np.repeat(ids, sizes), np.repeat(word_of, sizes)
            spelled = codes.astype(np.uint32).tobytes().decode("utf-32-le").encode()
            ids[ids < 0] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        return ids.astype(np.int32), np.bincount(word_of, minlength=n_words)

    def encode(self, texts: list[str], begins: list[bool]) -> list[np.ndarray]:
        """Token ids of each text, without an end id; a text that begins a document gets a space before it."""
        if len(self.known) > WORDS_HELD:
            self._forget()
        words = [self.words((MARK if begin and text else "") + text.replace(" ", MARK))
                 for text, begin in zip(texts, begins, strict=True)]
        old = len(self.known)
        numbers = [np.array([self.known.setdefault(word, len(self.known)) for word in of_text], np.int64)
                   for of_text in words]
        if len(self.known) > old:
            ids, counts = self.merged(list(self.known)[old:])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return [self._of_words(of_text) for of_text in numbers]

    def _of_words(self, numbers: np.ndarray) -> np.ndarray:
        counts = self.counts[numbers]
        shift = self.starts[numbers] - (np.cumsum(counts) - counts)
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())]

    def decode(self, ids: np.ndarray, begins: bool = True) -> bytes:
        """The UTF-8 text of ids made by ``encode``, without the space put before a document."""
        text = b"".join(self.decoded[ids])
        return text[1:] if begins and text.startswith(b" ") else text

    def safe_cut(self, text: str, near: int) -> int:
        """The first place from ``near`` on that no token can reach across."""
        while near < len(text) and (text[near - 1].replace(" ", MARK),
                                    text[near].replace(" ", MARK)) in self.neighbours:
            near += 1
        return near


@lru_cache(maxsize=2)
def piece_encoder(model_file: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once per Python process."""
    return PieceEncoder(model_file)


def _cut(model, chunk: int):
    """Pieces (row keys, n, is_last, text) of documents (row keys, text)."""
    schema = pa.schema([*((key, pa.int64()) for key in KEYS), ("n", pa.int32()),
                        ("is_last", pa.bool_()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)

        def rows():
            for batch in batches:
                a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for i in range(batch.num_rows):
                    text, start, n = batch.column(2)[i].as_py() or "", 0, 0
                    while start < len(text) or not n:
                        end = encoder.safe_cut(text, min(start + chunk, len(text)))
                        yield a[i], b[i], n, end == len(text), text[start:end]
                        start, n = end, n + 1
        yield from record_batches(rows(), schema, lambda row: len(row[4]) + 50, BATCH_CHARS)
    return run


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts, once split into words, take little memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy()
        slices = np.cumsum(sizes) // CHARS_AT_ONCE
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(sizes)), strict=True):
            yield batch.slice(start, length)


def _encode(model):
    """Replace the last column, text, by ids; n and is_last say where in its document it lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        for batch in _sliced(batches):
            begins = [n == 0 for n in batch.column("n").to_pylist()]
            ids = encoder.encode(strings(batch.column("text")), begins)
            ids = [np.append(of_text, np.int32(encoder.end_id)) if is_last else of_text
                   for of_text, is_last in zip(ids, batch.column("is_last").to_pylist(), strict=True)]
            ends = np.cumsum([len(of_text) for of_text in ids])
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()),
                pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
            yield pa.record_batch([*batch.columns[:-1], lists], names=[*batch.schema.names[:-1], "ids"])
    return run


def encode_documents(documents: DataFrame, model_file: bytes,
                     chunk: int = CHUNK_CHARS) -> tuple[DataFrame, DataFrame]:
    """Token ids (doc_id, row keys, n, is_last, ids, copies) of documents (doc_id, text).

    The first table has one row per document. The second has the documents longer
    than ``chunk`` characters, in several rows ordered by n; joined, their ids are
    those of the whole text. Repeated rows of it are given once, with their number.
    """
    model = documents.sparkSession.sparkContext.broadcast(model_file)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keys_sql = f"{KEYS[0]} long, {KEYS[1]} long"
    rows = documents.select("doc_id", *row_keys("doc_id", "text"), "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = (rows.where(~is_long)
             .select("doc_id", *KEYS, F.lit(0).alias("n"), F.lit(True).alias("is_last"), "text"))
    encoded = short.mapInArrow(
        _encode(model), f"doc_id {id_type}, {keys_sql}, n int, is_last boolean, ids array<int>")
    # Repeated rows are encoded once.
    long = rows.where(is_long)
    pieces = (long.select(*KEYS, "text").dropDuplicates(KEYS)
              .mapInArrow(_cut(model, chunk), f"{keys_sql}, n int, is_last boolean, text string")
              .repartition(*KEYS, "n")
              .mapInArrow(_encode(model), f"{keys_sql}, n int, is_last boolean, ids array<int>"))
    ids_of = long.groupBy(*KEYS, "doc_id").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    whole = encoded.withColumn("copies", F.lit(1))
    return whole, pieces.join(ids_of, KEYS).select(whole.columns)


def _digests(model):
    """Digest rows that arrive document by document, in order, holding one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            ids_column = batch.column("ids")
            values, ends = ids_column.values.to_numpy(), ids_column.offsets.to_numpy()
            flags = zip(batch.column("n").to_pylist(), batch.column("is_last").to_pylist(), strict=True)
            for i, (n, is_last) in enumerate(flags):
                ids = values[ends[i]:ends[i + 1]]
                ids_hash.update((" " * bool(count and len(ids)) + " ".join(encoder.written[ids])).encode())
                text_hash.update(encoder.decode(ids, begins=n == 0))
                count += len(ids)
                if is_last:
                    done.append((i, count, ids_hash.hexdigest(), text_hash.hexdigest()))
                    count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
            if done:
                rows, *columns = zip(*done, strict=True)
                first = batch.select(["doc_id", "copies"]).take(pa.array(rows))
                yield pa.record_batch(
                    [*first.columns, *(pa.array(values, field.type)
                                       for values, field in zip(columns, _DIGEST, strict=True))],
                    names=["doc_id", "copies", *_DIGEST.names])
    return run


def digested(whole: DataFrame, parts: DataFrame, model_file: bytes) -> DataFrame:
    """Per encoded document: token count and digests of its ids and of the text they decode to."""
    model = whole.sparkSession.sparkContext.broadcast(model_file)
    schema = f"doc_id {whole.schema['doc_id'].dataType.simpleString()}, copies int, {_DIGEST_SQL}"
    parts = parts.repartition(*KEYS).sortWithinPartitions(*KEYS, "n")
    return (whole.mapInArrow(_digests(model), schema).unionByName(parts.mapInArrow(_digests(model), schema))
            .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the 32k sentence-piece vocabulary and decode it again."""
    model_file = read_vocabulary("piece_bpe_32k.model")
    documents = load(spark, sf_dir, "documents", "doc_id", "text")
    return digested(*encode_documents(documents, model_file), model_file)
