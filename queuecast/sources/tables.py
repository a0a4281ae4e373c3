"""Reading the input tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below folder ``root`` (a file or a folder of files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    Naming ``columns`` projects them right away so that the Parquet scan
    reads only those columns (the plan shows them in ``ReadSchema``).
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
