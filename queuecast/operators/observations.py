"""Queue observation profiles, quantiles and arrival freshness.

All are grouped aggregates, so Spark combines per map task before the
shuffle and a very busy place costs one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.scoring import current_visitors, expected_waiting, min_max_ratio
from queuecast.functions.time import local_day, local_hour, local_ts
from queuecast.operators.history import kept_observations
from queuecast.schemas import HOUR_COLUMNS

LATE_AFTER_SECONDS = 86400


def valid_values(observations: DataFrame) -> DataFrame:
    """Kept observations (one per place and instant) with a non-negative waiting value."""
    kept = kept_observations(observations)
    return kept.filter(F.col("waiting").isNotNull() & (F.col("waiting") >= 0))


def hour_profile(observations: DataFrame) -> DataFrame:
    """Per place and Seoul hour of day: count, mean and max of queue values."""
    v = valid_values(observations)
    return v.groupBy("id", local_hour(F.col("calculation_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.col("waiting").cast("double")).alias("avg_waiting"),
        F.max("waiting").alias("max_waiting"))


def daily_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per place and Seoul day: exact count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy
    place's day is summarised in parallel; rank error is at most n / accuracy.
    """
    v = valid_values(observations)
    return v.groupBy("id", local_day(F.col("calculation_timestamp")).alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("waiting", [0.5, 0.9], accuracy).alias("_q")) \
        .select("id", "snapshot_date", "n", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))


def arrival_delay_seconds() -> "F.Column":
    return (F.unix_micros("ingested_at") - F.unix_micros("calculation_timestamp")) / F.lit(1e6)


def freshness(observations: DataFrame) -> DataFrame:
    """Per Seoul day of arrival: rows, late rows (over a day), mean / max delay, NULL waits."""
    delay = arrival_delay_seconds()
    return observations.groupBy(local_day(F.col("ingested_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count(F.when(delay > LATE_AFTER_SECONDS, 1)).alias("late"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
        F.count(F.when(F.col("waiting").isNull(), 1)).alias("null_waiting"))


def category_hour_waiting(observations: DataFrame, place_categories: DataFrame) -> DataFrame:
    """Per leaf category and Seoul hour: places, observations and mean queue.

    Observations are first summed per (place, hour) - a map-side combined
    aggregate, so a very busy place costs one partial row per task - and only
    those per-place sums (at most 24 per place) are joined to the categories.
    """
    v = valid_values(observations)
    per_place = v.groupBy("id", local_hour(F.col("calculation_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("waiting").cast("long")).alias("_sum"))
    j = per_place.join(place_categories.select("id", "category"), "id")
    return j.groupBy("category", "hour").agg(
        F.count_distinct("id").alias("places"),
        F.sum("_n").alias("observations"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_waiting"))


def weekly_trend(observations: DataFrame) -> DataFrame:
    """Per place and Seoul week (Monday start): count and mean queue, and the change on the
    place's previous observed week.

    Observations are aggregated to one row per (place, week) first (map-side
    combined), so the per-place window that finds the previous week sees one
    row per week, not the observations.
    """
    v = valid_values(observations)
    week = F.to_date(F.date_trunc("week", local_ts(F.col("calculation_timestamp"))))
    weekly = v.groupBy("id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.col("waiting").cast("double")).alias("avg_waiting"))
    prev = F.lag("avg_waiting").over(Window.partitionBy("id").orderBy("week_start"))
    return weekly.withColumn("prev_avg_waiting", prev) \
        .withColumn("change", F.col("avg_waiting") - F.col("prev_avg_waiting"))


def estimate_accuracy(observations: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per category and Seoul hour: observed and estimated queue and their mean distance.

    ``crawls`` has one row per place and crawl day, with place fields. An
    observation is held against its place's newest crawl up to that day. Equal
    observations of a place, day and hour are counted before the join, so a
    busy place joins few rows.
    """
    hours = F.array(*[F.col(c).cast("double") for c in HOUR_COLUMNS])
    bounds = crawls.groupBy("update_time").agg(
        F.array(*[F.min(c).cast("double") for c in HOUR_COLUMNS]).alias("_low"),
        F.array(*[F.max(c).cast("double") for c in HOUR_COLUMNS]).alias("_high"))
    until = F.lead("update_time").over(Window.partitionBy("id").orderBy("update_time"))
    places = crawls.filter(F.col("id").isNotNull() & F.col("update_time").isNotNull()).select(
        "id", "update_time", until.alias("_until"), F.col("level2").alias("category"),
        "base_population", hours.alias("_hours")).join(bounds, "update_time")
    ts = F.col("calculation_timestamp")
    counted = valid_values(observations).groupBy(
        "id", local_day(ts).alias("_day"), local_hour(ts).alias("hour"), "waiting").agg(
        F.count(F.lit(1)).alias("_n"))
    j = counted.join(places, "id").filter(
        (F.col("_day") >= F.col("update_time")) & (F.col("_until").isNull() | (F.col("_day") < F.col("_until"))))
    ratio = min_max_ratio(*[F.get(c, F.col("hour")) for c in ("_hours", "_low", "_high")])
    j = j.withColumn("_ratio", ratio).withColumn(
        "_visitors", current_visitors(F.col("base_population"), F.col("_ratio")))
    # A count that only rounding keeps below one visitor is one visitor.
    one = F.when(F.abs(F.col("_visitors") - 1) < 1e-9, F.lit(1.0)).otherwise(F.col("_visitors"))
    j = j.withColumn("_expected", expected_waiting(one, F.col("_ratio")))

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("_n")) / F.sum("_n")

    return j.groupBy("category", F.col("hour").cast("int").alias("hour")).agg(
        F.sum("_n").alias("observations"), mean(F.col("waiting")).alias("avg_observed"),
        mean(F.col("_expected")).alias("avg_expected"),
        mean(F.abs(F.col("_expected") - F.col("waiting"))).alias("mean_abs_error"))
