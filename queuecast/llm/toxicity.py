"""Toxicity scores from a small bidirectional recurrent network.

Words enter through a hashed embedding of the word and the mean of the hashed
embeddings of its letter triples. A gated recurrent unit reads each window of
words in both directions, attention pools its states, and a logistic unit
scores the window. Windows overlap and cover the whole text; a document's score
is that of its worst window.

The network is trained in numpy on a bounded, balanced sample of labelled
documents, weighting each document's worst window, and then scores all
documents. Null and empty texts score like a window of no words, other columns
are never inputs, and null or repeated ids and repeated rows keep their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.plans.common import load

THRESHOLD = 0.7
WINDOW_WORDS = 32
STRIDE_WORDS = 24
SAMPLE_PER_LABEL = 1_000  # labelled documents read for training, of each label
WORD_ROWS, TRIPLE_ROWS = 8_192, 8_192
WORD_SIZE, TRIPLE_SIZE, HIDDEN = 4, 8, 8
TRAINING_STEPS, BATCH = 260, 32
SEED = 7
BLOCK_BYTES = 60_000  # text scored at once

# Bytes that separate words become zero, A-Z become a-z.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 0
                     for c in range(256)], dtype=np.uint8)


def word_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word rows, and letter-triple rows per byte, of translated bytes ending in zero.

    Bytes between words get the last row, which stays zero.
    """
    inside = data != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    wide = np.concatenate([[0], data, [0]]).astype(np.uint32)
    triples = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B)
               + wide[2:] * np.uint32(0xC2B2AE35))
    triples = (triples ^ triples >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    if not len(starts):
        return starts, np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.add.reduceat(np.where(inside, triples, 0).astype(np.uint32), starts, dtype=np.uint32)
    words = (sums * np.uint32(0x297A2D39)) >> np.uint32(32 - 13)
    rows = np.where(inside, triples >> np.uint32(32 - 13), TRIPLE_ROWS)
    return starts, words.astype(np.int64), rows.astype(np.int64)


def _scattered(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the value vectors that share a row."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(values.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ToxicityModel:
    """The network's parameters, with forward and backward passes over windows of words."""

    def __init__(self, seed: int = SEED):
        rng = np.random.default_rng(seed)

        def normal(*shape, scale=0.3):
            return rng.normal(0, scale, shape).astype(np.float32)

        size = WORD_SIZE + TRIPLE_SIZE
        self.p = {"word": normal(WORD_ROWS, WORD_SIZE, scale=0.05),
                  "triple": normal(TRIPLE_ROWS + 1, TRIPLE_SIZE, scale=0.05),
                  "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN),
                  "bias": np.full(1, -1, np.float32)}
        for way in "fb":
            self.p |= {f"x{way}": normal(size, 3 * HIDDEN), f"h{way}": normal(HIDDEN, 3 * HIDDEN),
                       f"c{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.p["triple"][TRIPLE_ROWS] = 0

    def inputs(self, starts: np.ndarray, words: np.ndarray, triples: np.ndarray,
               inside: np.ndarray) -> np.ndarray:
        """One vector per word: its own embedding and the mean of its letter triples'."""
        letters = np.add.reduceat(self.p["triple"].take(triples, axis=0), starts, axis=0)
        lengths = np.add.reduceat(inside.astype(np.float32), starts)
        return np.concatenate([self.p["word"][words], letters / lengths[:, None]], axis=1)

    def _steps(self, way: str, gates: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States (time, window, hidden) of one direction over gates (time, window, 3 * hidden)."""
        state = np.zeros((gates.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*gates.shape[:2], HIDDEN), np.float32), []
        for t in range(len(gates)) if way == "f" else reversed(range(len(gates))):
            carried = state @ self.p["h" + way]
            both = _sigmoid(gates[t, :, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            reset, update = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
            step = update * mask[t]
            if keep:
                kept.append((t, state, carried, reset, update, new))
            state = state + step * (new - state)
            states[t] = state
        return states, kept

    def forward(self, x: np.ndarray, at: np.ndarray, mask: np.ndarray,
                keep: bool = True) -> tuple[np.ndarray, dict]:
        """Window scores; ``at`` (time, window) are positions in ``x``, ``mask`` marks real words."""
        mask = mask[:, :, None]
        kept: dict = {}
        sides = []
        for way in "fb":
            gates = x @ self.p["x" + way] + self.p["c" + way]
            states, kept[way] = self._steps(way, gates.take(at, axis=0), mask, keep)
            sides.append(states)
        states = np.concatenate(sides, axis=2)
        weight = np.exp(np.clip(states @ self.p["attend"], -15, 15)) * mask[:, :, 0]
        weight /= weight.sum(axis=0) + 1e-9
        pooled = (weight[:, :, None] * states).sum(axis=0)
        score = _sigmoid(pooled @ self.p["out"] * 3 + self.p["bias"])
        return score, kept | {"states": states, "weight": weight, "pooled": pooled, "mask": mask}

    def gradients(self, x: np.ndarray, at: np.ndarray, kept: dict, error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Parameter gradients and input gradients for the errors (score - label) of the windows."""
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        grads = {"out": 3 * error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = 3 * error[:, None] * self.p["out"]
        to_attend = weight * ((states - pooled) * to_pooled).sum(axis=2)
        grads["attend"] = np.einsum("tw,twh->h", to_attend, states)
        to_states = weight[:, :, None] * to_pooled + to_attend[:, :, None] * self.p["attend"]
        to_x = np.zeros_like(x)
        for side, way in enumerate("fb"):
            own = to_states[:, :, side * HIDDEN:(side + 1) * HIDDEN]
            to_gates = np.zeros((*at.shape, 3 * HIDDEN), np.float32)
            to_h, back = np.zeros_like(self.p["h" + way]), np.zeros((at.shape[1], HIDDEN), np.float32)
            for t, state, carried, reset, update, new in reversed(kept[way]):
                back = back + own[t]
                step = update * kept["mask"][t]
                to_new = back * step * (1 - new * new)
                to_update = back * (new - state) * kept["mask"][t] * update * (1 - update)
                to_reset = to_new * carried[:, 2 * HIDDEN:] * reset * (1 - reset)
                to_gates[t] = np.concatenate([to_reset, to_update, to_new], axis=1)
                to_carried = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
                to_h += state.T @ to_carried
                back = back * (1 - step) + to_carried @ self.p["h" + way].T
            flat = _scattered(at.ravel(), to_gates.reshape(-1, 3 * HIDDEN), len(x))
            grads |= {"h" + way: to_h, "x" + way: x.T @ flat, "c" + way: flat.sum(axis=0)}
            to_x += flat @ self.p["x" + way].T
        return grads, to_x


def _windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first word, end) of the overlapping windows of texts laid end to end.

    A text without words gets one empty window.
    """
    counts = np.maximum(1, -(-(n_words - (WINDOW_WORDS - STRIDE_WORDS)) // STRIDE_WORDS))
    document = np.repeat(np.arange(len(n_words)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    offset = np.cumsum(n_words) - n_words
    first = offset[document] + number * STRIDE_WORDS
    return document, first, np.minimum(first + WINDOW_WORDS, (offset + n_words)[document])


def _prepared(texts: list[bytes]):
    data = _LETTERS[np.frombuffer(b"\0".join([*texts, b""]) or b"\0", np.uint8)]
    starts, words, triples = word_features(data)
    ends = np.cumsum([len(text) + 1 for text in texts])
    n_words = np.diff(np.searchsorted(starts, ends), prepend=0)
    document, first, end = _windows(n_words)
    at = first + np.arange(WINDOW_WORDS)[:, None]
    mask = (at < end).astype(np.float32)
    return data != 0, starts, words, triples, document, np.minimum(at, max(0, len(starts) - 1)), mask


def score_texts(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """The highest window score of each text."""
    inside, starts, words, triples, document, at, mask = _prepared(texts)
    x = (model.inputs(starts, words, triples, inside) if len(starts)
         else np.zeros((1, WORD_SIZE + TRIPLE_SIZE), np.float32))
    scores, _ = model.forward(x, at, mask, keep=False)
    return np.maximum.reduceat(scores, np.flatnonzero(np.diff(document, prepend=-1))).astype(float)


def train(texts: list[bytes], labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = SEED) -> ToxicityModel:
    """Fit by Adam; each document's error goes to its windows in proportion to how toxic they look."""
    model, rng = ToxicityModel(seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.p.items()}
    groups = [group for label in (0, 1) if len(group := np.flatnonzero(labels == label))]
    if not groups:
        return model
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(group, BATCH // len(groups)) for group in groups])
        inside, starts, words, triples, document, at, mask = _prepared([texts[i] for i in chosen])
        if not len(starts):
            continue
        x = model.inputs(starts, words, triples, inside)
        scores, kept = model.forward(x, at, mask)
        # A toxic document needs one toxic window, a clean one none: noisy-or early
        # on shares the signal among windows, later the worst window carries it.
        sharp = 1 + 3 * step / steps
        share = np.exp(sharp * np.log(scores / (1 - scores + 1e-6) + 1e-6))
        share /= np.bincount(document, share)[document] + 1e-9
        truth = labels[chosen][document]
        error = np.where(truth == 1, share * (scores - 1), scores * 0.5 * (share + 0.1)).astype(np.float32)
        grads, to_x = model.gradients(x, at, kept, error / BATCH)
        grads["word"] = _scattered(words, to_x[:, :WORD_SIZE], WORD_ROWS)
        lengths = np.add.reduceat(inside.astype(np.float32), starts)
        owner = np.cumsum(np.bincount(starts, minlength=len(inside))) - 1
        spread = (to_x[:, WORD_SIZE:] / lengths[:, None])[owner[inside]]
        grads["triple"] = _scattered(triples[inside], spread, TRIPLE_ROWS + 1)
        rate = 0.02 * (1 - step / (steps + 1))
        for name, grad in grads.items():
            first[name] += 0.1 * (grad - first[name])
            second[name] += 0.01 * (grad * grad - second[name])
            model.p[name] -= (rate * first[name] / (1 - 0.9**step)
                              / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            texts, size, scores = [], 0, []
            for text in batch.column("text"):
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size > BLOCK_BYTES:
                    scores.append(score_texts(model.value, texts))
                    texts, size = [], 0
            if texts:
                scores.append(score_texts(model.value, texts))
            if scores:
                yield batch, np.concatenate(scores)
    return run


def fitted_model(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train on at most ``per_label`` documents of each label, the first by a hash of their id.

    ``labels`` has doc_id and toxic. Without labelled documents the model is untrained.
    """
    spread = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(*spread).limit(per_label) for label in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"]))
    rows = (documents.select("doc_id", "text").join(sample, "doc_id").orderBy(*spread, "text")
            .limit(2 * per_label).select("text", "toxic").collect())
    return train([(row[0] or "").encode() for row in rows], np.array([row[1] for row in rows]))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def scored_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document (doc_id, text)."""
    score = _scored(documents.sparkSession.sparkContext.broadcast(model))

    def run(batches):
        for batch, scores in score(batches):
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "score"])
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns kept, that score below ``threshold``."""
    score = _scored(documents.sparkSession.sparkContext.broadcast(model))

    def run(batches):
        for batch, scores in score(batches):
            yield batch.filter(pa.array(scores < threshold))
    return documents.mapInArrow(run, documents.schema)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labels that training may use; a third of the documents is held out for evaluation."""
    return load(spark, sf_dir, "labels", "doc_id", "toxic").where(~_held_out())


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; rows with ``held_out`` were not trained on."""
    documents = load(spark, sf_dir, "documents", "doc_id", "text")
    model = fitted_model(documents, training_labels(spark, sf_dir))
    return (scored_documents(documents, model)
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
