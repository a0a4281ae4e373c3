"""Validation of arriving rows: each row gets the first quarantine reason that applies.

Exact repeats are found by grouping on all columns (map-side combined), and
the copies beyond the first are restored with ``explode(array_repeat)`` so
every quarantined input row appears once, copies counted separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.hourly import HOURS, profile_is_valid
from queuecast.functions.time import local_midnight
from queuecast.operators.dedup import observation_winner_order, snapshot_winner_order

OBSERVATION_COLUMNS = ["id", "waiting", "calculation_timestamp", "ingested_at"]
SNAPSHOT_COLUMNS = ["id", "place_name", "category_name", "category_group_code", "address_name",
                    "road_address_name", "phone", "x", "y", "rating", "review_count",
                    "blog_count", "hourly_visit", "img_url", "update_time", "loaded_at"]


def _distinct_with_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def _classify(df: DataFrame, columns: Sequence[str], key: Sequence[str],
              order: Sequence[Column], checks: Sequence[tuple[str, Column]],
              late: Column) -> DataFrame:
    """All input rows with ``reason`` (NULL when clean) and ``late``; one row per input row."""
    distinct = _distinct_with_copies(df, columns)
    w = Window.partitionBy(*key).orderBy(*order)
    distinct = distinct.withColumn("_kept", F.row_number().over(w) == 1)
    reason = F.when(~F.col("_kept"), F.lit("superseded"))
    for name, cond in checks:
        reason = reason.when(cond, F.lit(name))
    first = distinct.withColumn("reason", reason)
    repeats = distinct.filter(F.col("_copies") > 1).withColumn(
        "_copies", F.explode(F.array_repeat(F.lit(1), (F.col("_copies") - 1).cast("int")))) \
        .withColumn("reason", F.lit("repeat"))
    rows = first.unionByName(repeats)
    return rows.select(*columns, "reason", late.alias("late"))


def classify_observations(observations: DataFrame) -> DataFrame:
    """Every observation with its reason (repeat, superseded, null_waiting, negative_waiting)."""
    checks = [("null_waiting", F.col("waiting").isNull()),
              ("negative_waiting", F.col("waiting") < 0)]
    late = F.col("ingested_at") > F.col("calculation_timestamp") + F.expr("INTERVAL 1 DAY")
    return _classify(observations.select(*OBSERVATION_COLUMNS), OBSERVATION_COLUMNS,
                     ["id", "calculation_timestamp"], observation_winner_order(), checks, late)


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every crawl row with its reason (repeat, superseded, failed_fetch, bad_hourly, missing_value)."""
    valid = profile_is_valid(F.col("hourly_visit"))
    zeros = F.from_json("hourly_visit", "array<double>")
    failed = ((F.col("rating") == 0) & (F.col("review_count") == 0) & (F.col("blog_count") == 0)
              & valid & F.forall(zeros, lambda v: v == 0.0) & (F.size(zeros) == HOURS))
    checks = [("failed_fetch", F.coalesce(failed, F.lit(False))),
              ("bad_hourly", ~valid),
              ("missing_value", F.col("rating").isNull() | F.col("review_count").isNull()
               | F.col("blog_count").isNull())]
    late = F.col("loaded_at") > local_midnight(F.col("update_time")) + F.expr("INTERVAL 2 DAYS")
    return _classify(snapshots.select(*SNAPSHOT_COLUMNS), SNAPSHOT_COLUMNS,
                     ["id", "update_time"], snapshot_winner_order(), checks, late)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def clean(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("reason", "late")
