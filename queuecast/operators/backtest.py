"""Archived recommendation scores held against the queues observed afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.operators.history import kept_observations

SCORES = ["rec_quality", "rec_balanced", "rec_convenience"]
DECIMALS = 9  # scores that agree so far are equal


def observed_after_scoring(scores: DataFrame, observations: DataFrame) -> DataFrame:
    """Each run's scores of a place with the first queue seen from then on within the clock hour.

    Of a place scored more than once in a run the highest values count. NULL and
    negative queues are no observations.
    """
    seen = kept_observations(observations).where("waiting >= 0").select(
        "id", F.date_trunc("hour", "calculation_timestamp").alias("_hour"),
        F.col("calculation_timestamp").alias("_seen_at"), "waiting")
    runs = scores.select("id", "calculation_timestamp", F.date_trunc("hour", "calculation_timestamp").alias("_hour"),
                         *[F.when(~F.isnan(c), F.round(c, DECIMALS)).alias(c) for c in SCORES])
    # Grouped by what the join is keyed on and the run, so the rows stay where the join left them.
    return (runs.join(seen, ["id", "_hour"]).where("_seen_at >= calculation_timestamp")
            .groupBy("id", "_hour", "calculation_timestamp")
            .agg(*[F.max(c).alias(c) for c in SCORES], F.min_by("waiting", "_seen_at").alias("waiting")))


def with_mean_rank(cells: DataFrame, keys: Sequence[str], value: str, width: float, name: str) -> DataFrame:
    """Add ``name``, the ascending rank of ``value`` within ``keys``; equal values share their mean rank.

    Each cell stands for as many rows as its column ``places`` says. Values are
    ranked within ranges of ``width`` and the sizes of lower ranges are added, so
    one large group spreads over tasks.
    """
    counts = cells.groupBy(*keys, value).agg(F.sum("places").alias("_count")).withColumn(
        "_range", F.floor(F.col(value) / width))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.groupBy(*keys, "_range").agg(F.sum("_count").alias("_size")).select(
        *keys, "_range", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_below"))
    within = Window.partitionBy(*keys, "_range").orderBy(value)
    ranks = counts.join(below, [*keys, "_range"]).select(
        *keys, value, (F.col("_below") + F.sum("_count").over(within) - (F.col("_count") - 1) / 2).alias(name))
    return cells.join(ranks, [*keys, value])


def score_backtest(scores: DataFrame, observations: DataFrame) -> DataFrame:
    """Per run and score: places with an observed queue, their mean queue, and the rank correlation of both.

    A negative correlation means that better-scored places had shorter queues.
    It is NULL when all scores or all queues are equal.
    """
    keys = ["calculation_timestamp", "score"]
    cells = (observed_after_scoring(scores, observations)
             .unpivot(["calculation_timestamp", "waiting"], SCORES, "score", "value").where("value is not null")
             .groupBy(*keys, "value", "waiting").agg(F.count(F.lit(1)).alias("places")))
    cells = with_mean_rank(cells, keys, "value", 0.001, "_x")
    cells = with_mean_rank(cells, keys, "waiting", 1_000, "_y")

    def total(term: str) -> str:
        return f"sum(places * {term})"

    # Mean ranks add up to those of distinct values, so both means are (n + 1) / 2.
    centre = "sum(places) * pow((sum(places) + 1) / 2, 2)"
    correlation = (f"IF(min(_x) = max(_x) OR min(_y) = max(_y), NULL, ({total('_x * _y')} - {centre}) / "
                   f"sqrt(({total('_x * _x')} - {centre}) * ({total('_y * _y')} - {centre})))")
    return cells.groupBy(*keys).agg(
        F.sum("places").alias("places"), F.expr(f"{total('waiting')} / sum(places)").alias("avg_waiting"),
        F.expr(correlation).alias("rank_correlation"))
