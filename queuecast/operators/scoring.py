"""Hour-aware visitor ratio, queue estimate and recommendation scores per place.

Input rows carry the place fields of ``places.with_place_fields``. The only
cross-row step is the min / max of the hour column over all places, a
global aggregate evaluated once as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions import scoring as S
from queuecast.functions.time import business_hour, epoch_seconds, local_day


def with_hour_ratio(places: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Add ``hour``, ``hour_value`` (time{hour}) and its min-max ``hour_ratio``."""
    hour = business_hour(as_of)
    value = F.col(f"time{hour}")
    bounds = places.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))
                        .alias("b")).scalar()
    # Bound once to a column so the subquery is planned and run once.
    df = places.withColumn("_bounds", bounds)
    return df.withColumns({
        "hour": F.lit(hour),
        "hour_value": value,
        "hour_ratio": S.min_max_ratio(value.cast("double"), F.col("_bounds.lo").cast("double"),
                                      F.col("_bounds.hi").cast("double")),
    }).drop("_bounds")


def with_queue_estimate(places: DataFrame, as_of: str | dt.datetime, seed: int) -> DataFrame:
    """Add ``current_visitors``, ``expected_waiting``, ``z`` and ``waiting``.

    ``z`` is drawn from the place id, the seed and the scoring instant, so the
    same parameters always give the same queue, whatever the partitioning.
    """
    df = with_hour_ratio(places, as_of)
    df = df.withColumn("current_visitors",
                       S.current_visitors(F.col("base_population"), F.col("hour_ratio")))
    df = df.withColumn("expected_waiting",
                       S.expected_waiting(F.col("current_visitors"), F.col("hour_ratio")))
    df = df.withColumn("z", S.keyed_normal(seed, F.col("id"), epoch_seconds(as_of)))
    return df.withColumn("waiting", S.noisy_waiting(F.col("expected_waiting"),
                                                    F.col("current_visitors"), F.col("z")))


def with_recommendations(places: DataFrame, as_of: str | dt.datetime, seed: int) -> DataFrame:
    """Add the three norms and the three recommendation scores."""
    df = with_queue_estimate(places, as_of, seed)
    df = df.withColumns({
        "quality_norm": S.saturating_norm("quality_score", S.QUALITY_HALF),
        "visitors_norm": S.saturating_norm("current_visitors", S.VISITORS_HALF),
        "waiting_norm": S.saturating_norm("waiting", S.WAITING_HALF),
    })
    return df.withColumns({
        name: S.weighted_score("quality_norm", "visitors_norm", "waiting_norm", weights)
        for name, weights in S.SCORE_WEIGHTS.items()
    })


def score_drift(history: DataFrame) -> DataFrame:
    """Per Seoul day and cluster: runs, places, and mean and spread of each score.

    Repeated rows count once; NULL and NaN scores are left out of their own figures.
    """
    figures = []
    for name in ("quality", "balanced", "convenience"):
        score = F.nanvl(f"rec_{name}", F.lit(None).cast("double"))
        figures += [F.avg(score).alias(f"mean_{name}"), F.stddev_pop(score).alias(f"std_{name}")]
    return history.distinct().groupBy(
        local_day(F.col("calculation_timestamp")).alias("snapshot_date"), "cluster").agg(
        F.count_distinct("calculation_timestamp").alias("runs"),
        F.count_distinct("id").alias("places"), *figures)
