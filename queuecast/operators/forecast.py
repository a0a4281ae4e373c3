"""How long the queue usually is at each place and hour, learned from past observations.

A place's own median of an hour counts the more, the more often that hour was
observed. The rest comes from the hour's mean over the place's category, scaled by
how busy the place is against its category. Places never observed get the mean of
their category, or of all places if that is new too.

The model is one table with four kinds of rows, small beside the observations:
``place_hour`` (id, hour), ``place`` (id), ``category_hour`` (category, hour) and
``hour``. Observations are gathered per place and hour in each task before any
shuffle, so a busy place is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions import text
from queuecast.functions.time import local_hour
from queuecast.operators.dedup import keep_first
from queuecast.operators.history import kept_observations

# Observations of an hour at which a place's own median and its category count alike.
PRIOR = 2


def counted_observations(observations: DataFrame) -> DataFrame:
    """One observation per place and instant, without sensor errors, with its Seoul hour."""
    return (kept_observations(observations).where("waiting >= 0")
            .withColumn("hour", local_hour(F.col("calculation_timestamp"))))


def place_categories(crawls: DataFrame) -> DataFrame:
    """Each crawled place and the second level of its newest category path."""
    newest = keep_first(crawls.select("id", "category_name", "update_time", "loaded_at"), ["id"],
                        [F.desc("update_time"), F.desc("loaded_at"), F.asc_nulls_last("category_name")])
    return newest.select("id", text.category_level2(F.col("category_name")).alias("category"))


def fit_queue_model(observations: DataFrame, places: DataFrame) -> DataFrame:
    """The model's rows from observations and ``places`` (id, category)."""
    by_hour = counted_observations(observations).groupBy("id", "hour").agg(
        F.percentile_approx("waiting", 0.5, 1000).cast("double").alias("median"),
        F.sum("waiting").alias("total"), F.count(F.lit(1)).alias("n"))
    by_hour = by_hour.join(places, "id", "left")
    mean = (F.sum("total") / F.sum("n")).alias("value")
    hours = by_hour.groupBy("hour").agg(mean, F.sum("n").alias("n"))
    categories = by_hour.where("category is not null").groupBy("category", "hour").agg(mean, F.sum("n").alias("n"))
    usual = (by_hour.join(categories.select("category", "hour", F.col("value").alias("of_category")),
                          ["category", "hour"], "left")
             .join(hours.select("hour", F.col("value").alias("of_all")), "hour")
             .withColumn("usual", F.col("n") * F.coalesce("of_category", "of_all")))
    levels = usual.groupBy("id").agg(
        ((F.sum("total") + PRIOR) / (F.sum("usual") + PRIOR)).alias("value"), F.sum("n").alias("n"))

    def rows(df: DataFrame, kind: str) -> DataFrame:
        types = {"id": "long", "category": "string", "hour": "int"}
        return df.select(F.lit(kind).alias("kind"),
                         *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
                         "value", "n")
    return (rows(by_hour.drop("category").withColumnRenamed("median", "value"), "place_hour")
            .unionByName(rows(levels, "place")).unionByName(rows(categories, "category_hour"))
            .unionByName(rows(hours, "hour")))


def predict_queues(model: DataFrame, places: DataFrame) -> DataFrame:
    """Expected queue (id, hour, predicted_waiting) of each place (id, category) at each Seoul hour."""
    def part(kind: str, *keys: str) -> DataFrame:
        return model.where(F.col("kind") == kind).select(*keys, F.col("value").alias(f"{kind}_value"), F.col("n").alias(f"{kind}_n"))

    hours = places.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    known = (hours.join(part("place", "id"), "id", "left").join(part("place_hour", "id", "hour"), ["id", "hour"], "left")
             .join(part("category_hour", "category", "hour"), ["category", "hour"], "left")
             .join(part("hour", "hour"), "hour", "left"))
    n = F.coalesce("place_hour_n", F.lit(0))
    usual = F.coalesce("category_hour_value", "hour_value", F.lit(0.0)) * F.coalesce("place_value", F.lit(1.0))
    own = F.coalesce("place_hour_value", F.lit(0.0))
    return known.select("id", F.col("hour").cast("int").alias("hour"),
                        ((n * own + PRIOR * usual) / (n + PRIOR)).alias("predicted_waiting"))


def forecast_errors(forecast: DataFrame, model: DataFrame, observations: DataFrame) -> DataFrame:
    """One row: mean absolute error on ``observations`` of the forecast, and of the mean of each hour."""
    means = model.where("kind = 'hour'").select("hour", F.col("value").alias("hour_mean"))
    seen = counted_observations(observations).groupBy("id", "hour", "waiting").agg(F.count(F.lit(1)).alias("n"))
    both = seen.join(forecast, ["id", "hour"]).join(means, "hour")

    def error(column: str) -> Column:
        return F.sum(F.abs(F.col(column) - F.col("waiting")) * F.col("n")) / F.sum("n")
    return both.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("observations"),
                    error("predicted_waiting").alias("forecast_error"), error("hour_mean").alias("hourly_mean_error"))
