"""Vector compression: each vector as one byte per part, the nearest entry of that part's codebook.

Components become integers, floor(256 * x), and vectors are cut into equal
parts. Codebooks start from the vectors with the smallest ids; every round
assigns all parts to their nearest entries and moves each entry to the mean of
its parts. All comparisons are decided on exact integers, ties by lower index.

Most distances need not be computed again after the first assignment. Each part
keeps its closest entries with lower bounds of their distances, in order, and
one bound for all other entries. Bounds shrink by how far entries moved. Only
where a bound no longer excludes an entry are distances computed, of the listed
entries if the outer bound holds and of all otherwise. How many entries are
listed follows from how many were needed in the round before.

Vectors that are null or hold null or non-finite components are dropped, and so
are those of another length than most of the vectors with the smallest ids. Null
ids come last in order; repeated ids and rows each keep their own output row.
Fewer vectors than entries make smaller codebooks; no vectors give no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.plans.common import load
from queuecast.session import fresh_folder

PARTS = 16
ENTRIES = 64
ROUNDS = 2

FAR = np.int64(2**31 - 1)  # bound of the other entries when all are listed
LARGEST_CELL = 2**24       # beyond this, squared distances could pass 64 bits

_STATE_SQL = "cells array<int>, near array<int>, bounds array<int>, needed int"


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole part of each square root."""
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    roots -= roots * roots > squares
    return roots + ((roots + 1) ** 2 <= squares)


def _squares(cells: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``cells`` to every entry."""
    total = np.zeros((len(cells), len(entries)), np.int64)
    for i in range(cells.shape[1]):
        total += (cells[:, i, None] - entries[None, :, i]) ** 2
    return total


def _ranked(cells: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, ...]:
    """Per row its ``listed`` + 1 nearest entries, and whole distances to them and to the next one."""
    k = len(entries)
    keys = _squares(cells, entries) * k + np.arange(k)
    kept = min(listed + 2, k)
    keys = np.sort(np.partition(keys, kept - 1, axis=1)[:, :kept], axis=1)
    near, distances = keys % k, _root(keys // k)
    if kept < listed + 2:  # every entry is listed
        missing = listed + 2 - kept
        near = np.pad(near, ((0, 0), (0, missing)), mode="edge")
        distances = np.pad(distances, ((0, 0), (0, missing)), constant_values=FAR)
    return near[:, :-1], distances[:, 1:]


def _reassigned(cells, entries, moved, near, bounds, listed) -> tuple[np.ndarray, ...]:
    """Nearest entries after the entries moved, computing only distances that bounds leave open.

    ``near`` holds the assigned entry and the listed ones, ``bounds`` a lower bound for
    each listed one and one for all others. Returns both anew, shortened to ``listed``,
    and how many listed entries had to be compared per row.
    """
    own = ((cells - entries[near[:, 0]]) ** 2).sum(axis=1)
    moves = np.concatenate([moved[near[:, 1:]], np.full((len(near), 1), moved.max())], axis=1)
    bounds = np.where(bounds == FAR, FAR, np.maximum(bounds - moves, 0))
    open_ = bounds ** 2 <= own[:, None]
    needed = open_[:, :-1].sum(axis=1)

    every = np.flatnonzero(open_[:, -1])
    some = np.flatnonzero((needed > 0) & ~open_[:, -1])
    if len(some):
        of_row = near[some]
        keys = ((cells[some, None] - entries[of_row]) ** 2).sum(axis=2) * len(entries) + of_row
        order = np.argsort(keys, axis=1, kind="stable")
        near[some] = np.take_along_axis(of_row, order, axis=1)
        bounds[some, :-1] = _root(np.take_along_axis(keys, order, axis=1)[:, 1:] // len(entries))
    # The rows decided by their bounds alone only need those put in order.
    order = np.argsort(bounds[:, :-1], axis=1, kind="stable")
    near[:, 1:] = np.take_along_axis(near[:, 1:], order, axis=1)
    bounds[:, :-1] = np.take_along_axis(bounds[:, :-1], order, axis=1)
    if len(every):
        near[every], bounds[every] = _ranked(cells[every], entries, near.shape[1] - 1)
    if listed < near.shape[1] - 1:
        bounds = np.concatenate([bounds[:, :listed], bounds[:, listed:].min(axis=1, keepdims=True)], axis=1)
        near = near[:, :listed + 1]
    return near, bounds, needed


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    flat = values.reshape(len(values), -1).astype(np.int32)
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))


def _assign(codebooks: np.ndarray, previous: np.ndarray | None, listed: int):
    """Assign all parts; the last columns are the cells and, after the first time, the kept bounds."""
    moved = None
    if previous is not None:
        squares = ((codebooks - previous) ** 2).sum(axis=2)
        moved = _root(squares)
        moved += moved * moved < squares

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            cells = _matrix(batch.column("cells"), rows).reshape(rows, len(codebooks), -1)
            if np.abs(cells).max() >= LARGEST_CELL:
                raise ValueError(f"vector components must lie below {LARGEST_CELL // 256} in size")
            if moved is not None:
                near = _matrix(batch.column("near"), rows).reshape(rows, len(codebooks), -1)
                bounds = _matrix(batch.column("bounds"), rows).reshape(rows, len(codebooks), -1)
            found = []
            for part, entries in enumerate(codebooks):
                if moved is None:
                    found.append((*_ranked(cells[:, part], entries, listed), np.zeros(rows, np.int64)))
                else:
                    found.append(_reassigned(cells[:, part], entries, moved[part], near[:, part].copy(),
                                             bounds[:, part], listed))
            nearest, kept, needed = (np.stack(values, axis=1) for values in zip(*found, strict=True))
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), _lists(cells), _lists(nearest),
                 _lists(kept), pa.array(needed.max(axis=1), pa.int32())],
                names=["vec_id", "label", "cells", "near", "bounds", "needed"])
    return run


def _totals(parts: int, entries: int):
    """Per part and entry of one task: how many parts are assigned to it, their sum, and entries needed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, needed = np.zeros(parts * entries, np.int64), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = _matrix(batch.column("cells"), batch.num_rows).reshape(batch.num_rows * parts, -1)
            near = _matrix(batch.column("near"), batch.num_rows).reshape(batch.num_rows, parts, -1)[:, :, 0]
            slots = (near + np.arange(parts) * entries).ravel()
            counts += np.bincount(slots, minlength=len(counts))
            sums = np.zeros((len(counts), cells.shape[1]), np.int64) if sums is None else sums
            np.add.at(sums, slots, cells)
            needed = max(needed, max(batch.column("needed").to_pylist()))
        used = np.flatnonzero(counts)
        if len(used):
            totals = pa.ListArray.from_arrays(
                pa.array(np.arange(len(used) + 1) * sums.shape[1], pa.int32()), pa.array(sums[used].ravel()))
            yield pa.record_batch([pa.array(used), pa.array(counts[used]), totals,
                                   pa.array(np.full(len(used), needed), pa.int32())],
                                  names=["slot", "n", "total", "needed"])
    return run


def _moved(codebooks: np.ndarray, state: DataFrame) -> tuple[np.ndarray, int]:
    """Codebooks with each used entry at the mean of its parts, and how many listed entries were needed."""
    parts, entries, width = codebooks.shape
    sums = (state.select("cells", "near", "needed")
            .mapInArrow(_totals(parts, entries), "slot long, n long, total array<long>, needed int")
            .groupBy("slot").agg(F.sum("n"), F.max("needed"),
                                 *(F.sum(F.col("total")[i]) for i in range(width))))
    result, needed = codebooks.copy().reshape(parts * entries, width), 0
    for slot, n, most, *total in sums.collect():  # one row per codebook entry at most
        result[slot] = [value // n for value in total]
        needed = max(needed, most)
    return result.reshape(codebooks.shape), needed


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                       rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes (vec_id, label, code array<int>, error) of vectors (vec_id, label, embedding), and the codebooks.

    ``error`` is the squared distance between a vector's cells and its entries.
    The codebooks are indexed by part, entry and position within the part.
    """
    spark = vectors.sparkSession
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cells = vectors.where(F.col("embedding").isNotNull() & is_finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("cells"))
    first = [row.cells for row in
             cells.orderBy(F.col("vec_id").asc_nulls_last(), "cells").limit(entries).collect()]
    widths = Counter(len(row) for row in first if len(row) and len(row) % parts == 0)
    if not widths:
        empty = cells.limit(0).select("vec_id", "label", F.array().cast("array<int>").alias("code"),
                                      F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    width = widths.most_common(1)[0][0]
    codebooks = np.array([row for row in first if len(row) == width], np.int64)
    codebooks = codebooks.reshape(len(codebooks), parts, -1).transpose(1, 0, 2)

    folder = fresh_folder(spark, "vector-codes")
    types = {name: cells.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, {_STATE_SQL}"
    listed, previous = max(entries // 4, 1), None
    state = cells.where(F.size("cells") == width)
    for number in range(rounds):
        state = _stored(state.mapInArrow(_assign(codebooks, previous, listed), schema), f"{folder}/{number}")
        previous = codebooks
        codebooks, needed = _moved(codebooks, state)
        if number:
            listed = min(listed, max(needed, entries // 8, 1))
    final = state.mapInArrow(_assign(codebooks, previous, listed), schema)
    return _stored(_with_errors(final, codebooks), f"{folder}/codes"), codebooks


def _with_errors(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.arange(len(codebooks))
        for batch in batches:
            if batch.num_rows:
                cells = _matrix(batch.column("cells"), batch.num_rows).reshape(batch.num_rows, len(parts), -1)
                code = _matrix(batch.column("near"), batch.num_rows).reshape(batch.num_rows, len(parts), -1)[:, :, 0]
                errors = ((cells - codebooks[parts, code]) ** 2).sum(axis=(1, 2))
                yield pa.record_batch([batch.column("vec_id"), batch.column("label"), _lists(code),
                                       pa.array(errors)], names=["vec_id", "label", "code", "error"])
    types = {name: state.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return state.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, "
                                 "code array<int>, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all integers of the codebooks, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label."""
    codes, codebooks = compressed_vectors(load(spark, sf_dir, "embeddings", "vec_id", "label", "embedding"))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
