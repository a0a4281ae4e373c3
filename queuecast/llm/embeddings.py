"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Vectors are projected on many random directions. In the sorted order of each
projection, a vector collides with the others in the window around it; only
windows in the sparse tails are kept, where close vectors stay together and
others seldom meet: every vector enters the tails in which it lies furthest
out. Vectors of few components get fewer directions, and so wider tails. Pairs that collide in enough projections - a count calibrated for the
similarity threshold - are verified by their cosine in double precision.

Equal vectors are compared once. A tail with very many vectors is dealt over
tasks as pairs of blocks, and each task returns link counts and a spanning
forest, never pairs. Vectors that are null, zero, or hold null or non-finite
components link with nothing; repeated ids and rows keep their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from queuecast.llm.components import connected_components, merge_labels
from queuecast.llm.rows import KEYS, checkpointed, row_keys
from queuecast.plans.common import load

MIN_COSINE = 0.9
DIRECTIONS = 512
FEW_COMPONENTS, FEW_DIRECTIONS = 5, 32  # vectors up to this size lie between too many directions
TAILS = 12  # projections in which each vector is kept
RECALL = 0.999  # of pairs at the threshold that must reach the collision count
BLOCK = 2_048  # vectors of one tail compared in one task
SEED = 3


def directions(size: int) -> np.ndarray:
    """Random unit directions for vectors of ``size`` components, one per column."""
    count = DIRECTIONS if size > FEW_COMPONENTS else FEW_DIRECTIONS
    found = np.random.default_rng(SEED).normal(size=(size, count))
    return found / np.linalg.norm(found, axis=0)


def tails(vectors: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The ``TAILS`` tails in which each vector lies furthest out; tail 2i+1 is direction i's upper one."""
    projected = vectors @ lines
    chosen = np.argpartition(-np.abs(projected), TAILS, axis=1)[:, :TAILS]
    return (2 * chosen + (np.take_along_axis(projected, chosen, 1) > 0)).astype(np.int16)


def _marked(found: np.ndarray) -> np.ndarray:
    marks = np.zeros((len(found), 2 * DIRECTIONS), np.float32)
    np.put_along_axis(marks, found.astype(np.int64), 1, axis=1)
    return marks


def collisions_needed(size: int, cosine: float = MIN_COSINE, pairs: int = 4_000) -> int:
    """The largest collision count that enough simulated pairs at the threshold reach."""
    rng = np.random.default_rng(SEED + 1)
    x, y = rng.normal(size=(2, pairs, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
    lines = directions(size)
    near = cosine * x + np.sqrt(1 - cosine**2) * y
    counts = (_marked(tails(x, lines)) * _marked(tails(near, lines))).sum(axis=1)
    needed = int(np.quantile(counts, 1 - RECALL, method="lower"))
    if not needed:
        raise ValueError(f"pairs at a cosine of {cosine} are too far apart to collide in the tails")
    return needed


def _unit_vectors(data: list[bytes], kind: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(data), kind).reshape(len(data), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch, kind: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, rows, tails) of a batch whose last column holds vectors."""
    data = batch.column(batch.num_columns - 1).to_pylist()
    sizes = np.array([len(value) for value in data])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = _unit_vectors([data[i] for i in rows], kind)
        yield vectors.shape[1], rows, tails(vectors, directions(vectors.shape[1]))


def _tail_sizes(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, found in _by_size(batch, kind):
                tail, count = np.unique(found, return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(tail), size)), pa.array(tail.astype(np.int64)),
                                       pa.array(count)], names=["size", "tail", "count"])
    return run


def _dealt(kind: str, block_counts: dict[tuple[int, int], int]):
    """One row per vector, tail and pair of blocks that it takes part in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                nodes = batch.column(0).to_numpy()
                for size, rows, found in _by_size(batch, kind):
                    row, tail = np.repeat(rows, TAILS), found.ravel().astype(np.int64)
                    blocks = np.array([block_counts[size, t] for t in tail.tolist()])
                    own = (nodes[row] * 2654435761 >> 16) % blocks
                    row, tail, own = (np.repeat(v, blocks) for v in (row, tail, own))
                    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    signature = [found[i].tobytes() for i in range(len(rows))]
                    place = np.searchsorted(rows, row)
                    yield pa.record_batch(
                        [pa.array(np.full(len(row), size)), pa.array(tail), pa.array(np.minimum(own, other)),
                         pa.array(np.maximum(own, other)), pa.array(own), batch.column(0).take(pa.array(row)),
                         batch.column(1).take(pa.array(row)), pa.array(signature, pa.binary()).take(pa.array(place)),
                         batch.column(2).take(pa.array(row))],
                        names=["size", "tail", "low", "high", "own", "node", "copies", "tails", "vector"])
    return run


def _linked(kind: str, needed: dict[int, int], cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        size, tail, low, high = (value.as_py() for value in key)
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        own = table.column("own").to_numpy()
        vectors = _unit_vectors(table.column("vector").to_pylist(), kind)
        marks = _marked(np.frombuffer(b"".join(table.column("tails").to_pylist()), np.int16).reshape(-1, TAILS))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        labels, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        for start in range(0, len(left), 256):
            rows = left[start:start + 256]
            passing = marks[rows] @ marks[right].T >= needed[size]
            a, b = np.nonzero(passing & (vectors[rows] @ vectors[right].T >= cosine))
            a, b = rows[a], right[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            for part in range(0, len(a), 20_000):
                i, j = a[part:part + 20_000], b[part:part + 20_000]
                # A pair is counted only in the first tail that it shares.
                first = (marks[i] * marks[j]).argmax(axis=1) == tail
                i, j = i[first], j[first]
                links += np.bincount(i, copies[j], len(nodes)).astype(np.int64)
                links += np.bincount(j, copies[i], len(nodes)).astype(np.int64)
                labels = merge_labels(labels, i, j)
        found = links > 0
        return pa.table({"a": nodes[found], "b": nodes[labels[found]], "links": links[found]})
    return run


def linked_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of (vec_id, embedding): its links, its component's smallest vec_id, and whether it is that one."""
    element = vectors.schema["embedding"].dataType.elementType
    kind = "<f4" if isinstance(element, FloatType) else "<f8"
    keyed = vectors.select("vec_id", "embedding", *row_keys("embedding"))
    usable = ("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) "
              "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(value.as_py(), kind).tobytes() for value in batch.column(4)]
            yield pa.record_batch([*batch.columns[:4], pa.array(data, pa.binary())],
                                  names=[*KEYS, "first_id", "copies", "vector"])
    distinct = checkpointed(
        keyed.where(usable).groupBy(*KEYS).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                                               F.first("embedding").alias("embedding"))
        .mapInArrow(packed, f"{KEYS[0]} long, {KEYS[1]} long, first_id long, copies long, vector binary")
        .withColumn("node", F.monotonically_increasing_id()))
    inputs = distinct.select("node", "copies", "vector")
    # At most two rows per direction and vector size come back to the driver.
    sizes = (inputs.mapInArrow(_tail_sizes(kind), "size long, tail long, count long")
             .groupBy("size", "tail").agg(F.sum("count").alias("count")).collect())
    block_counts = {(row["size"], row["tail"]): -(-row["count"] // BLOCK) for row in sizes}
    needed = {size: collisions_needed(size, cosine) for size in {row["size"] for row in sizes}}
    links = checkpointed(
        inputs.mapInArrow(_dealt(kind, block_counts),
                          "size long, tail long, low long, high long, own long, node long, copies long, "
                          "tails binary, vector binary")
        .groupBy("size", "tail", "low", "high")
        .applyInArrow(_linked(kind, needed, cosine), "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b"))
    rooted = (distinct.drop("vector").join(counts, "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(rooted.join(smallest, "root").select(
        *KEYS, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return (keyed.drop("embedding").join(named, KEYS, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return linked_vectors(load(spark, sf_dir, "embeddings", "vec_id", "embedding"))
