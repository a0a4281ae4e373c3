"""Keeping one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    ``row_number() == 1`` lets the optimizer insert a partial per-key limit
    before the shuffle (WindowGroupLimit), so duplicates are dropped map-side.
    Keys must not be skewed to a single hot value; the keys used here are
    (place, time) or (place, crawl day), which spread evenly.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .filter(F.col("_first_rank") == 1).drop("_first_rank"))


# Columns that break remaining ties between crawl rows of one place and day
# (rows equal on load time, rating and name but differing elsewhere): filled
# values first, then the smallest, so the pick never depends on row order.
SNAPSHOT_TIEBREAK = ["category_name", "category_group_code", "address_name",
                     "road_address_name", "phone", "x", "y", "review_count", "blog_count",
                     "hourly_visit", "img_url"]


_TIEBREAK_ORDER: list[Column] = []


def _tiebreak_order() -> list[Column]:
    if not _TIEBREAK_ORDER:
        _TIEBREAK_ORDER.extend(F.col(c).asc_nulls_last() for c in SNAPSHOT_TIEBREAK)
    return _TIEBREAK_ORDER


def snapshot_precedence() -> list[Column]:
    """Crawl row precedence as far as it decides rating and name."""
    return [F.col("loaded_at").desc(), F.col("rating").desc_nulls_last(), F.col("place_name").asc()]


def snapshot_winner_order() -> list[Column]:
    """Crawl row precedence: latest load, then highest rating (NULL lowest), then smallest name.

    Needs all crawl columns: the remaining ones make the order total.
    """
    return [*snapshot_precedence(), *_tiebreak_order()]


def observation_winner_order() -> list[Column]:
    """Queue observation precedence: latest arrival, then larger waiting (NULL lowest)."""
    return [F.col("ingested_at").desc(), F.col("waiting").desc_nulls_last()]
