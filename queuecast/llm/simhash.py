"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits are linked. A vantage-point
tree splits the distinct fingerprints by their Hamming distance to chosen
fingerprints; a fingerprint near a split is also sent to the shards across it,
so that every linked pair meets in one shard, where a local tree finds it.
Each shard returns a spanning forest of its links, never all pairs.

Null texts count as empty; texts without words have fingerprint zero and are
linked with one another. Null or repeated ids and repeated rows keep their own
rows; a component is named by its smallest non-null id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components, merge_labels
from queuecast.llm.rows import KEYS, checkpointed, row_keys
from queuecast.plans.common import load

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_SIZE = 4_096  # distinct fingerprints per shard aimed at
TREE_SAMPLE = 65_536  # fingerprints that the top tree is fitted on
LOCAL_PAIRS = 262_144  # pairs compared at once; larger local sets are split first

_LOW_BITS = np.uint64(0x0101010101010101)  # the lowest bit of each byte

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash: each bit is 1 if over half of the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), dtype="<u8")
    counts = np.empty(64, dtype=np.int64)
    groups = np.arange(0, len(hashes), 255)  # sums of 255 bits fit a byte
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, groups)
        counts[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    """Append the fingerprint (as signed long) of the last column to the columns before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle)
                              for text in batch.column(batch.num_columns - 1)], dtype=np.uint64)
            yield pa.record_batch([*batch.columns[:-1], pa.array(found.view(np.int64))],
                                  names=[*batch.schema.names[:-1], "fingerprint"])
    return run


def with_fingerprints(rows: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the last column, a text, by its fingerprint as a signed long."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(_fingerprints(shingle), ", ".join([*kept, "fingerprint long"]))


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _vantage(prints: np.ndarray) -> tuple[np.uint64, int]:
    """The candidate that spreads the others' distances most, and their median distance."""
    candidates = prints[:: max(1, len(prints) // 8)][:8]
    spread = prints[:: max(1, len(prints) // 2048)]
    best = max(candidates, key=lambda point: _distance(spread, point).astype(float).std())
    return best, int(np.median(_distance(prints, best)))


class VantageTree:
    """A complete binary vantage-point tree in arrays; node i has children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.points = np.zeros(2**depth - 1, dtype=np.uint64)
        self.radii = np.zeros(2**depth - 1, dtype=np.int16)
        self._fit(0, sample)

    def _fit(self, node: int, sample: np.ndarray) -> None:
        if node >= len(self.points):
            return
        if len(sample):
            self.points[node], self.radii[node] = _vantage(sample)
        inside = _distance(sample, self.points[node]) <= self.radii[node]
        self._fit(2 * node + 1, sample[inside])
        self._fit(2 * node + 2, sample[~inside])

    def shards(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, shard, at home) such that any two prints within ``reach`` share a shard.

        Of two prints parted by a split, the inner one also visits the outer side.
        """
        position = np.arange(len(prints))
        node, home = np.zeros(len(prints), dtype=np.int64), np.ones(len(prints), dtype=bool)
        for _ in range(self.depth):
            distance = _distance(prints[position], self.points[node]).astype(np.int16)
            radius = self.radii[node]
            inner = np.where(home, distance <= radius, distance - reach <= radius)
            outer = np.where(home, distance > radius, distance + reach > radius)
            crosses = home & inner & (distance + reach > radius)
            position = np.concatenate([position[inner], position[outer], position[crosses]])
            home = np.concatenate([home[inner], home[outer], np.zeros(crosses.sum(), dtype=bool)])
            node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2, 2 * node[crosses] + 2])
        return position, node - len(self.points), home


def local_links(prints: np.ndarray, home: np.ndarray, reach: int) -> np.ndarray:
    """Label each print of a shard by the first print it is linked to, directly or not.

    Pairs of two visitors are left to the shards where one of them is at home.
    """
    labels = np.arange(len(prints))

    def search(members: np.ndarray, visitors: np.ndarray) -> None:
        nonlocal labels
        if not len(members):
            return
        if len(members) * (len(members) + len(visitors)) > LOCAL_PAIRS and len(members) > 64:
            point, radius = _vantage(prints[members])
            inside = _distance(prints[members], point) <= radius
            if 8 < inside.sum() < len(members) - 8:
                near, far = members[inside], members[~inside]
                to_near = _distance(prints[near], point).astype(np.int16)
                to_visitors = _distance(prints[visitors], point).astype(np.int16)
                search(near, visitors[to_visitors - reach <= radius])
                search(far, np.concatenate([near[to_near + reach > radius],
                                            visitors[to_visitors + reach > radius]]))
                return
        others = np.concatenate([members, visitors])
        rows = max(1, LOCAL_PAIRS // len(others))
        for start in range(0, len(members), rows):
            block = members[start:start + rows]
            a, b = np.nonzero(_distance(prints[block][:, None], prints[others]) <= reach)
            labels = merge_labels(labels, block[a], others[b])

    search(np.flatnonzero(home), np.flatnonzero(~home))
    return labels


def _route(tree: VantageTree, reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(prints), 4096):
                part = prints[start:start + 4096]
                position, shard, home = tree.shards(part.view(np.uint64), reach)
                yield pa.record_batch([pa.array(shard), pa.array(part[position]), pa.array(home)],
                                      names=["shard", "fingerprint", "home"])
    return run


def _forest(reach: int):
    def run(table: pa.Table) -> pa.Table:
        prints = table.column("fingerprint").to_numpy()
        home = table.column("home").to_numpy()
        order = np.argsort(prints, kind="stable")
        prints, home = prints[order], home[order]
        labels = local_links(prints.view(np.uint64), home, reach)
        linked = labels != np.arange(len(labels))
        return pa.table({"a": prints[linked], "b": prints[labels[linked]]})
    return run


def linked_fingerprints(prints: DataFrame, reach: int = MAX_BITS,
                        shard_size: int = SHARD_SIZE) -> DataFrame:
    """(node, root) of every fingerprint linked to another one.

    ``prints`` holds distinct fingerprints (signed longs) in one column. The
    top tree is fitted on at most ``TREE_SAMPLE`` of them; all are searched.
    """
    count = prints.count()
    depth = min(12, max(0, math.ceil(math.log2(max(1, count / shard_size)))))
    sample = [row[0] for row in prints.orderBy(F.xxhash64("fingerprint"), "fingerprint")
              .limit(min(TREE_SAMPLE, 32 * 2**depth)).collect()]
    tree = VantageTree(np.array(sample, dtype=np.int64).view(np.uint64), depth)
    forest = (prints.mapInArrow(_route(tree, reach), "shard long, fingerprint long, home boolean")
              .groupBy("shard").applyInArrow(_forest(reach), "a long, b long"))
    return connected_components(forest)


def fingerprint_groups(fingerprints: DataFrame, reach: int = MAX_BITS) -> DataFrame:
    """(fingerprint, root) for the distinct fingerprints of a column; linked ones share the root."""
    prints = checkpointed(fingerprints.select("fingerprint").distinct())
    linked = linked_fingerprints(prints, reach)
    return (prints.join(linked, prints["fingerprint"] == linked["node"], "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def grouped(fingerprints: DataFrame, reach: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest doc_id reachable over links, to (doc_id, fingerprint) rows."""
    roots = checkpointed(fingerprint_groups(fingerprints, reach))
    first = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    smallest = (first.join(roots, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = checkpointed(roots.join(smallest, "root").select("fingerprint", "component_id"))
    return fingerprints.join(named, "fingerprint")


def without_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS,
                            reach: int = MAX_BITS) -> DataFrame:
    """One document, all columns kept, of each near-duplicate group: the one with the smallest doc_id."""
    keys = row_keys("doc_id", "text")
    prints = checkpointed(with_fingerprints(documents.select("doc_id", *keys, "text"), shingle))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *KEYS)
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (first.join(fingerprint_groups(prints, reach), "fingerprint")
            .groupBy("root").agg(F.min("first").alias("first"))
            .select(*(F.col(f"first.{key}") for key in KEYS)))
    return (documents.select("*", *keys).join(kept, KEYS, "left_semi")
            .dropDuplicates(KEYS).drop(*KEYS))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    documents = load(spark, sf_dir, "documents", "doc_id", "text")
    return grouped(checkpointed(with_fingerprints(documents))).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
