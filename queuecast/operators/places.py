"""Per-place operators over crawl snapshots: the day's places and their derived fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions import hourly, scoring, text
from queuecast.functions.time import as_date
from queuecast.operators.dedup import keep_first, snapshot_winner_order
from queuecast.schemas import HOUR_COLUMNS

# Fields compared between two weekly crawls, in report order.
COMPARED_FIELDS = ["place_name", "category_name", "address_name", "phone", "rating",
                   "review_count", "blog_count", "hourly_visit", "img_url"]


def days_places(snapshots: DataFrame, crawl_date: str | dt.date) -> DataFrame:
    """Crawl rows of one crawl day, one per place (the winning row), every category kept.

    The day filter is pushed into the Parquet scan before the per-place shuffle.
    """
    day = snapshots.filter(F.col("update_time") == F.lit(as_date(crawl_date)))
    return keep_first(day, ["id"], snapshot_winner_order())


def kept_crawls(snapshots: DataFrame) -> DataFrame:
    """One crawl row per (place, crawl day): the winner of repeats and reloads."""
    return keep_first(snapshots, ["id", "update_time"], snapshot_winner_order())


def with_place_fields(places: DataFrame) -> DataFrame:
    """Add the derived per-place fields every downstream table reads.

    Adds ``level2``, ``leaf``, ``hourly``/``hourly_valid``, ``time0..time23``,
    the five day-part sums and the popularity scores, both raw (``*_raw``)
    and rounded to four places. All narrow: no shuffle.
    """
    base = scoring.base_population(F.col("review_count"), F.col("blog_count"))
    df = places.withColumns({
        "level2": text.category_level2(F.col("category_name")),
        "leaf": text.category_leaf(F.col("category_name")),
        "hourly_valid": hourly.profile_is_valid(F.col("hourly_visit")),
        "base_population_raw": base,
        "quality_score_raw": scoring.quality_score(base, F.col("rating")),
    })
    df = df.withColumn("hourly", F.when(F.col("hourly_valid"),
                                        F.from_json("hourly_visit", "array<double>"))
                       .otherwise(hourly.zero_profile()))
    df = df.select("*", *hourly.hour_columns("hourly"))
    df = df.select("*", *hourly.daypart_sums())
    return df.withColumns({
        "base_population": scoring.round_half_away(F.col("base_population_raw"), 4, 18),
        "quality_score": scoring.round_half_away(F.col("quality_score_raw"), 4, 18),
    })


def category_levels(places: DataFrame) -> DataFrame:
    return places.select("id", text.category_level2(F.col("category_name")).alias("level2"),
                         text.category_leaf(F.col("category_name")).alias("leaf"))


def address_region_city(places: DataFrame) -> DataFrame:
    return places.select("id", text.address_part(F.col("address_name"), 0).alias("region"),
                         text.address_part(F.col("address_name"), 1).alias("city"))


def hourly_visit_parse(places: DataFrame) -> DataFrame:
    valid = hourly.profile_is_valid(F.col("hourly_visit"))
    return places.select(
        "id",
        F.when(valid, F.from_json("hourly_visit", "array<double>"))
        .otherwise(hourly.zero_profile()).alias("hourly"),
        valid.alias("valid"))


def hourly_visit_columns(places: DataFrame) -> DataFrame:
    return with_place_fields(places).select("id", *HOUR_COLUMNS)


def daypart_visit_sums(places: DataFrame) -> DataFrame:
    return with_place_fields(places).select("id", *hourly.DAYPARTS.keys())


def popularity_scores(places: DataFrame) -> DataFrame:
    return with_place_fields(places).select("id", "base_population", "quality_score")


def latest_state(snapshots: DataFrame) -> DataFrame:
    """Newest crawl row per place: latest crawl day first, then the usual winner rules.

    A late-loaded row of an older crawl day never replaces a newer day.
    """
    return keep_first(snapshots, ["id"],
                      [F.col("update_time").desc()] + snapshot_winner_order())


def weekly_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Places added, removed or changed between two crawl days, naming changed fields."""
    o = old.select("id", F.lit(True).alias("o_present"),
                   *[F.col(c).alias(f"o_{c}") for c in COMPARED_FIELDS])
    n = new.select("id", F.lit(True).alias("n_present"),
                   *[F.col(c).alias(f"n_{c}") for c in COMPARED_FIELDS])
    j = o.join(n, "id", "full_outer").withColumns({
        "in_old": F.col("o_present").isNotNull(),
        "in_new": F.col("n_present").isNotNull(),
    })
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                  for c in COMPARED_FIELDS]),
        lambda x: x.isNotNull())
    both = F.col("in_old") & F.col("in_new")
    out = j.select(
        "id",
        F.when(~F.col("in_old"), F.lit("added")).when(~F.col("in_new"), F.lit("removed"))
        .otherwise(F.lit("changed")).alias("change_type"),
        F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        F.col("o_place_name").alias("old_place_name"),
        F.col("n_place_name").alias("new_place_name"),
        F.col("o_rating").alias("old_rating"),
        F.col("n_rating").alias("new_rating"),
    )
    return out.filter((F.col("change_type") != "changed") | (F.size("changed_fields") > 0))
