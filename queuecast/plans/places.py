"""Jobs over the weekly crawl snapshots: the day's places, their features and scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.time import ts_literal
from queuecast.operators import clustering, places, scoring
from queuecast.plans.common import (AS_OF, CRAWL_DATE, PREVIOUS_CRAWL_DATE, SEED, TIEBREAK_SQL,
                                    fitted_model_tables, load)
from queuecast.schemas import HOUR_COLUMNS


def day_places(spark: SparkSession, root: str,
               crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """The day's places: one winning crawl row per place of ``crawl_date``, with place fields."""
    snapshots = load(spark, root, "crawl_snapshots")
    return places.with_place_fields(places.days_places(snapshots, crawl_date))


def category_levels(spark: SparkSession, root: str,
                    crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Second category level (for features) and leaf (for search) of each place."""
    return day_places(spark, root, crawl_date).select("id", "level2", "leaf")


def address_region_city(spark: SparkSession, root: str,
                        crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Region and city: the first two single-space pieces of each place's address."""
    snapshots = load(spark, root, "crawl_snapshots")
    return places.address_region_city(places.days_places(snapshots, crawl_date))


def hourly_visit_parse(spark: SparkSession, root: str,
                       crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Each place's 24-hour visitor list, or 24 zeros with valid=false when malformed."""
    return day_places(spark, root, crawl_date).select(
        "id", "hourly", F.col("hourly_valid").alias("valid"))


def hourly_visit_columns(spark: SparkSession, root: str,
                         crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """time0..time23 small-integer columns of each place's visitor list."""
    return day_places(spark, root, crawl_date).select("id", *HOUR_COLUMNS)


def daypart_visit_sums(spark: SparkSession, root: str,
                       crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Five day-part sums of the truncated hourly visitor values."""
    return day_places(spark, root, crawl_date).select(
        "id", "breakfast", "lunch", "dinner", "late_night", "over_night")


def popularity_scores(spark: SparkSession, root: str,
                      crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Popularity base from review and blog counts, and quality = base * rating."""
    return day_places(spark, root, crawl_date).select("id", "base_population", "quality_score")


def snapshot_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Newest crawl row of every place ever crawled."""
    return places.latest_state(load(spark, root, "crawl_snapshots"))


def weekly_place_changes(spark: SparkSession, root: str,
                         crawl_date: str | dt.date = CRAWL_DATE,
                         previous_date: str | dt.date = PREVIOUS_CRAWL_DATE) -> DataFrame:
    """Places added, removed or changed between two weekly crawls."""
    snapshots = load(spark, root, "crawl_snapshots")
    old = places.days_places(snapshots, previous_date)
    new = places.days_places(snapshots, crawl_date)
    return places.weekly_changes(old, new)


def hour_visit_ratio(spark: SparkSession, root: str, as_of=AS_OF,
                     crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """The current Seoul hour's visitor value per place, min-max scaled over all places."""
    df = scoring.with_hour_ratio(day_places(spark, root, crawl_date), as_of)
    return df.select("id", F.col("hour").cast("int").alias("hour"), "hour_value", "hour_ratio")


def queue_estimate(spark: SparkSession, root: str, as_of=AS_OF,
                   crawl_date: str | dt.date = CRAWL_DATE, seed: int = SEED) -> DataFrame:
    """Current visitors and a repeatable noisy queue length per place."""
    df = scoring.with_queue_estimate(day_places(spark, root, crawl_date), as_of, seed)
    return df.select("id", "current_visitors", "expected_waiting", "z", "waiting")


def recommendation_scores(spark: SparkSession, root: str, as_of=AS_OF,
                          crawl_date: str | dt.date = CRAWL_DATE, seed: int = SEED) -> DataFrame:
    """Quality, visitor and queue norms and the three weighted recommendation scores."""
    df = scoring.with_recommendations(day_places(spark, root, crawl_date), as_of, seed)
    return df.select("id", "quality_norm", "visitors_norm", "waiting_norm",
                     "rec_quality", "rec_balanced", "rec_convenience")


def realtime_scores(spark: SparkSession, root: str, as_of=AS_OF,
                    crawl_date: str | dt.date = CRAWL_DATE, seed: int = SEED) -> DataFrame:
    """The realtime table: visitors, queue and scores of every place for one hour."""
    df = scoring.with_recommendations(day_places(spark, root, crawl_date), as_of, seed)
    return df.select("id", "current_visitors", "waiting", "rec_quality", "rec_balanced",
                     "rec_convenience", ts_literal(as_of).alias("calculation_timestamp"))


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean and spread of the recommendation scores per cluster, to spot weight or model changes."""
    return scoring.score_drift(load(spark, root, "score_history"))


def category_one_hot(spark: SparkSession, root: str,
                     crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Each place's unscaled model input vector in the fitted model's feature order."""
    df = day_places(spark, root, crawl_date).withColumn(
        "_layout", clustering.feature_layout(fitted_model_tables(spark, root)[0]))
    return df.select("id", clustering.model_vector("_layout").alias("features"))


def _clustered(spark: SparkSession, root: str, crawl_date) -> DataFrame:
    return clustering.assign_clusters(day_places(spark, root, crawl_date),
                                      *fitted_model_tables(spark, root))


def cluster_assignment(spark: SparkSession, root: str,
                       crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Nearest fitted cluster centre of each place's scaled feature vector."""
    return _clustered(spark, root, crawl_date).select(
        "id", F.col("cluster").cast("smallint").alias("cluster"), "distance")


def static_feature_columns(df: DataFrame, as_of) -> DataFrame:
    return df.select(
        "id", F.col("level2").alias("category"), "base_population", "quality_score",
        F.round("rating", 2).cast("decimal(3,2)").alias("rating"), *HOUR_COLUMNS,
        F.col("cluster").cast("smallint").alias("cluster"),
        ts_literal(as_of).alias("calculated_at"))


def static_features(spark: SparkSession, root: str,
                    crawl_date: str | dt.date = CRAWL_DATE, as_of=AS_OF) -> DataFrame:
    """The static feature table: category, popularity, hour columns and cluster per place."""
    return static_feature_columns(_clustered(spark, root, crawl_date), as_of)


def model_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the fitted model tables, each passed or failed with a detail."""
    return clustering.model_checks(load(spark, root, "model_features"),
                                   load(spark, root, "model_centroids"))


def fit_model(spark: SparkSession, root: str, crawl_date: str | dt.date = CRAWL_DATE,
              k: int = 5):
    """Fit the scaler and k-means centres over the day's places."""
    from queuecast.operators.model_fit import fit_clusters
    return fit_clusters(day_places(spark, root, crawl_date), k=k)


def cluster_model_fit(spark: SparkSession, root: str, crawl_date: str | dt.date = CRAWL_DATE,
                      k: int = 5) -> DataFrame:
    """Fitted k-means centres in scaled space with the number of places assigned to each."""
    return fit_model(spark, root, crawl_date, k).sizes


def write_model(model, folder: str) -> None:
    """Write the fitted model as ``model_features`` and ``model_centroids`` tables under ``folder``."""
    model.features.write.mode("errorifexists").parquet(f"{folder}/model_features.parquet")
    model.centroids.write.mode("errorifexists").parquet(f"{folder}/model_centroids.parquet")


# Reference SQL (DuckDB dialect) for the default crawl day.
DAY_PLACES_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY loaded_at DESC, rating DESC NULLS LAST, place_name,
                                   {TIEBREAK_SQL}) AS rn
  FROM crawl_snapshots WHERE update_time = DATE '2024-06-24') WHERE rn = 1"""

ADDRESS_REGION_CITY_SQL = f"""
SELECT id, string_split(address_name, ' ')[1] AS region,
       string_split(address_name, ' ')[2] AS city
FROM ({DAY_PLACES_SQL})"""

CATEGORY_LEVELS_SQL = f"""
SELECT id, trim(string_split(category_name, '>')[2]) AS level2,
       trim(string_split(category_name, '>')[-1]) AS leaf
FROM ({DAY_PLACES_SQL})"""

POPULARITY_SCORES_SQL = f"""
WITH b AS (
  SELECT id, rating, ln(1 + coalesce(review_count, 0)) + 0.7 * ln(1 + coalesce(blog_count, 0))
         AS base FROM ({DAY_PLACES_SQL}))
SELECT id, CAST(round(base, 4) AS DECIMAL(18,4)) AS base_population,
       CAST(round(base * coalesce(rating, 0), 4) AS DECIMAL(18,4)) AS quality_score
FROM b"""

SNAPSHOT_LATEST_STATE_SQL = f"""
SELECT id, place_name, category_name, category_group_code, address_name, road_address_name,
       phone, x, y, rating, review_count, blog_count, hourly_visit, img_url, update_time,
       loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_time DESC, loaded_at DESC,
                                   rating DESC NULLS LAST, place_name,
                                   {TIEBREAK_SQL}) AS rn
      FROM crawl_snapshots) WHERE rn = 1"""

SCORE_DRIFT_SQL = """
SELECT CAST(timezone('UTC', calculation_timestamp) + INTERVAL 9 HOUR AS DATE) AS snapshot_date, cluster,
       count(DISTINCT calculation_timestamp) AS runs, count(DISTINCT id) AS places,
       avg(rec_quality) FILTER (WHERE NOT isnan(rec_quality)) AS mean_quality,
       stddev_pop(rec_quality) FILTER (WHERE NOT isnan(rec_quality)) AS std_quality,
       avg(rec_balanced) FILTER (WHERE NOT isnan(rec_balanced)) AS mean_balanced,
       stddev_pop(rec_balanced) FILTER (WHERE NOT isnan(rec_balanced)) AS std_balanced,
       avg(rec_convenience) FILTER (WHERE NOT isnan(rec_convenience)) AS mean_convenience,
       stddev_pop(rec_convenience) FILTER (WHERE NOT isnan(rec_convenience)) AS std_convenience
FROM (SELECT DISTINCT * FROM score_history) GROUP BY 1, 2"""
