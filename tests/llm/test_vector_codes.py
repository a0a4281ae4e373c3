"""Vector codes against a plain version that computes every distance in every round."""

import numpy as np
import pytest

from queuecast.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (vec_id, vector) rows, one vector at a time."""
    kept = sorted((row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])),
                  key=lambda row: row[0])
    cells = [np.floor(256 * np.array(vector)).astype(int).reshape(parts, -1).tolist() for _, vector in kept]
    books = [[cell[part] for cell in cells[:entries]] for part in range(parts)]

    def nearest(part, values):
        distances = [sum((a - b) ** 2 for a, b in zip(values, entry)) for entry in books[part]]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = {}
        for cell in cells:
            for part in range(parts):
                members.setdefault((part, nearest(part, cell[part])[0]), []).append(cell[part])
        for (part, entry), values in members.items():
            books[part][entry] = [sum(column) // len(values) for column in zip(*values)]
    found = []
    for (vec_id, _), cell in zip(kept, cells):
        codes, errors = zip(*(nearest(part, cell[part]) for part in range(parts)))
        found.append((vec_id, list(codes), sum(errors)))
    return found, books


@pytest.mark.parametrize("rounds, spread", [(2, 1.0), (6, 0.05), (0, 1.0)])
def test_codes_equal_the_plain_version(spark, rounds, spread):
    rng = np.random.default_rng(rounds)
    centres = rng.normal(size=(12, 8))
    made = [(i, (centres[i % 12] + spread * rng.normal(size=8)).round(2).tolist()) for i in range(600)]
    odd = [(601, None), (602, [None] * 8), (603, [float("nan")] * 8), (604, [float("inf")] * 8),
           (605, made[0][1]), (606, [0.0] * 8), (607, [0.0] * 8)]
    rows = made + odd
    vectors = spark.createDataFrame([(i, i % 3, vector, "x") for i, vector in rows],
                                    "vec_id long, label int, embedding array<double>, code string")
    codes, books = vector_codes.compressed_vectors(vectors.repartition(5), parts=4, entries=16, rounds=rounds)
    expected, expected_books = _plain(rows, 4, 16, rounds)
    assert books.tolist() == expected_books
    assert sorted((row.vec_id, row.code, row.error) for row in codes.collect()) == expected


def test_few_or_no_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>"
    one = spark.createDataFrame([(5, None, [0.5, -0.001]), (None, 1, [0.5, 0.0]), (7, 1, [])], schema)
    codes, books = vector_codes.compressed_vectors(one, parts=2, entries=4)
    assert sorted((str(row.vec_id), row.code, row.error) for row in codes.collect()) == [
        ("5", [0, 0], 0), ("None", [0, 1], 0)]
    assert vector_codes.compressed_vectors(one.limit(0))[0].isEmpty()


def test_query_sums_errors_by_label(spark, odd):
    rows = vector_codes.vector_codes(spark, odd).collect()
    table = {row.vec_id: row for row in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    kept = [(i, row.embedding) for i, row in table.items()]
    expected, books = _plain(kept, 16, 64, 2)
    sums = {}
    for vec_id, _, error in expected:
        sums[table[vec_id].label] = sums.get(table[vec_id].label, 0) + error
    assert sorted((row.vec_id, row.code, row.error, row.label_error) for row in rows) == [
        (vec_id, "".join(f"{x:02x}" for x in codes), error, sums[table[vec_id].label])
        for vec_id, codes, error in expected]
    assert {row.codebooks_sha256 for row in rows} == {vector_codes.codebooks_digest(np.array(books))}
