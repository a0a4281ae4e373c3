"""Near-duplicate search and repeated passages against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from queuecast.llm import embeddings, repeated_text, simhash
from queuecast.llm.components import connected_components


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, 6), (300, 200)]
    found = {r["node"]: r["root"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_vantage_point_shards_lose_no_link(spark):
    rng = np.random.default_rng(0)
    near = rng.integers(0, 2**63, 150, dtype=np.uint64)
    prints = [near, rng.integers(0, 2**63, 900, dtype=np.uint64)]
    for _ in range(4):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64))
        prints.append(near)
    prints = np.unique(np.concatenate(prints))
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)):
        parent[root(int(i))] = root(int(j))
    expected = defaultdict(set)
    for i, value in enumerate(prints.view(np.int64).tolist()):
        expected[root(i)].add(value)
    found = defaultdict(set)
    frame = spark.createDataFrame([(v,) for v in prints.view(np.int64).tolist()], "fingerprint long")
    for row in simhash.linked_fingerprints(frame, 3, shard_size=100).collect():
        found[row["root"]].add(row["node"])
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(3, text, "x"), (2, text.upper(), "y"), (2, text.upper(), "y"), (4, "something else entirely", "x"),
            (5, None, None), (6, "  ", "x"), (None, text, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5]
    assert simhash.without_near_duplicates(documents.limit(0)).isEmpty()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:60] + rng.normal(scale=0.2, size=(60, 16)), base[:20]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None, 1.0]), (905, [float("inf")])]
    found = {r["vec_id"]: r for r in embeddings.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows) + len(odd)
    counted = np.array([found[i]["n_links"] for i, _ in rows])
    assert (counted <= links).all() and counted.sum() >= 0.99 * links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    assert all(found[210 + i]["component_id"] <= i and not found[210 + i]["kept"] for i in range(20))


def _brute_force(rows, size):
    words = [(doc_id, (text or "").split()) for doc_id, text in rows]
    seen = Counter(tuple(w[p:p + size]) for _, w in words for p in range(len(w) - size + 1))
    expected = []
    for doc_id, w in words:
        removed = {i for p in range(len(w) - size + 1) if seen[tuple(w[p:p + size])] > 1 for i in range(p, p + size)}
        expected.append((str(doc_id), len(w), len(removed), " ".join(x for i, x in enumerate(w) if i not in removed)))
    return sorted(expected)


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [rng.choices(vocabulary[:k], k=rng.randint(20, 90)) for k in (2, 3, 5, *[300] * 6) * 3]

    def text():
        words = []
        for _ in range(rng.randint(1, 6)):
            words += (rng.choice(passages)[rng.randint(0, 8):] if rng.random() < 0.6
                      else rng.choices(vocabulary, k=rng.randint(1, 80)))
            words += ["a", "b"] * rng.choice([0, 0, 0, 30]) + ["a"] * rng.choice([0, 0, 0, 60])
        return rng.choice([" ", "\n", " \t "]).join(words)
    rows = [(i, text()) for i in range(120)] + [(None, None), (900, ""), (901, "x" * 40)]
    rows += [rows[3], (902, rows[7][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeated_text.without_repeats(frame).collect()
    assert sorted((str(r[0]), r[1], r[2], r[3]) for r in found) == _brute_force(rows, repeated_text.WINDOW)


def test_long_texts_are_cut_without_losing_windows(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 500)
    words = [f"w{i % 977}" for i in range(3000)]
    batch = pa.record_batch([pa.array([1]), pa.array([2]), pa.array([" ".join(words)])], names=["a", "b", "text"])
    starts = []
    for parts, names, owner, first in repeated_text._blocks(iter([batch])):
        shift = [p[2] for p in parts]
        starts += [i + shift[o] - int(first[o]) for i, o in enumerate(owner.tolist()) if o >= 0]
    assert starts == list(range(len(words) - repeated_text.WINDOW + 1))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6])
def test_vectors_of_few_components_link_as_in_brute_force(spark, size):
    vectors = np.random.default_rng(size).normal(size=(150, size))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in embeddings.linked_vectors(rows).collect()}
    assert sum(found.values()) >= 0.99 * links.sum() and all(found[i] <= links[i] for i in found)
