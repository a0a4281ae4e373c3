"""Row identity and Arrow batch helpers shared by the text jobs.

Document ids may be null or repeated, so rows are identified by two 64-bit
hashes of id and text; fully repeated rows share them and get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.session import ensure_checkpoint_dir

KEYS = ["_key_a", "_key_b"]

# Text characters gathered before a batch of results is handed back to Spark.
BATCH_CHARS = 8_000_000


def row_keys(*columns: str) -> list[Column]:
    """Two independent hashes that identify a row by the given columns."""
    values = [F.col(f"`{c}`") for c in columns]
    return [F.xxhash64(*values).alias(KEYS[0]),
            F.xxhash64(F.lit(1), *reversed(values)).alias(KEYS[1])]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def strings(column: pa.Array) -> list[str]:
    """The column's values, null as the empty string."""
    return [value or "" for value in column.to_pylist()]


def record_batches(rows: Iterable[tuple], schema: pa.Schema,
                   size: Callable[[tuple], int] = lambda row: 1,
                   limit: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches of at most about ``limit`` in total ``size``."""
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += size(row)
        if weight >= limit:
            yield _packed(held, schema)
            held, weight = [], 0
    if held:
        yield _packed(held, schema)


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(values, field.type)
                            for values, field in zip(columns, schema, strict=True)], schema)
