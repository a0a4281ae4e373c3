"""Cutting category paths and addresses into their parts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def category_level2(path: Column) -> Column:
    """Second '>' segment, space-trimmed; NULL when the path has no second segment."""
    return F.trim(F.get(F.split(path, ">", -1), 1))


def category_leaf(path: Column) -> Column:
    """Last '>' segment, space-trimmed; the whole trimmed text without '>'."""
    return F.trim(F.element_at(F.split(path, ">", -1), -1))


def category_leaf_exact(path: Column) -> Column:
    """Last piece at the exact separator ' > ', untrimmed (warehouse-SQL form)."""
    return F.split_part(path, F.lit(" > "), F.lit(-1))


def address_part(address: Column, index: int) -> Column:
    """Piece ``index`` (from 0) of the address cut at every single space; NULL if absent."""
    return F.get(F.split(address, " ", -1), index)


def address_part_or_empty(address: Column, index: int) -> Column:
    """Piece ``index`` (from 0) cut at single spaces, '' if absent (warehouse-SQL form)."""
    return F.split_part(address, F.lit(" "), F.lit(index + 1))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normaliser), one Arrow batch at a time."""
    return text.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalized_name(name: Column) -> Column:
    """Name compared for renames: NFC, trimmed, white space folded, lower case."""
    # (?U): Unicode white space too (no-break and ideographic spaces).
    folded = F.regexp_replace(nfc(name), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(folded, r"^ | $", ""))
