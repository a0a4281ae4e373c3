"""Jobs over queue observations and crawl rows: profiles, freshness and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.text import category_leaf
from queuecast.operators import backtest
from queuecast.operators import observations as O
from queuecast.operators import validation as V
from queuecast.operators.places import kept_crawls, latest_state, with_place_fields
from queuecast.plans.common import TIEBREAK_SQL, load
from queuecast.session import ensure_checkpoint_dir
from queuecast.sources.store import TableStore


def waiting_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per place and Seoul hour of day: observation count, mean and max queue."""
    return O.hour_profile(load(spark, root, "waiting_observations"))


def waiting_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per place and Seoul day: exact count, approximate median and 90th percentile queue."""
    return O.daily_quantiles(load(spark, root, "waiting_observations"))


def observation_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per Seoul day of arrival: rows, late rows and arrival delays."""
    return O.freshness(load(spark, root, "waiting_observations"))


def queue_estimate_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Estimated against observed queues per category and hour, to see where the estimate can be trusted."""
    crawls = with_place_fields(kept_crawls(load(spark, root, "crawl_snapshots")))
    return O.estimate_accuracy(load(spark, root, "waiting_observations"), crawls)


def score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Archived recommendation scores held against the queues then observed, per scoring run."""
    return backtest.score_backtest(load(spark, root, "score_history"), load(spark, root, "waiting_observations"))


def observation_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined queue observations with their reason and a late flag."""
    return V.quarantined(V.classify_observations(load(spark, root, "waiting_observations")))


def snapshot_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined crawl rows with their reason and a late flag."""
    return V.quarantined(V.classify_snapshots(load(spark, root, "crawl_snapshots")))


def publish_validated(store: TableStore, classified: DataFrame, name: str) -> None:
    """Write clean rows to ``<name>_validated`` and quarantined rows to ``<name>_quarantine``."""
    ensure_checkpoint_dir(store.spark)
    classified = classified.checkpoint()  # both tables come from one classification
    store.publish(V.clean(classified), f"{name}_validated", skip_empty=False)
    store.publish(V.quarantined(classified), f"{name}_quarantine", skip_empty=False)


def store_validated(spark: SparkSession, root: str, store: TableStore) -> None:
    """Validate all queue observations and crawl rows into clean and quarantine tables."""
    publish_validated(store, V.classify_observations(load(spark, root, "waiting_observations")), "waiting_observations")
    publish_validated(store, V.classify_snapshots(load(spark, root, "crawl_snapshots")), "crawl_snapshots")


# Reference SQL (DuckDB dialect) stating what the profile queries return.
WAITING_HOUR_PROFILE_SQL = """
WITH kept AS (
  SELECT id, waiting, calculation_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY id, calculation_timestamp
                                 ORDER BY ingested_at DESC, waiting DESC NULLS LAST) AS rn
    FROM waiting_observations) WHERE rn = 1)
SELECT id, CAST(hour(timezone('UTC', calculation_timestamp) + INTERVAL 9 HOUR) AS INTEGER) AS hour,
       count(*) AS observations, CAST(avg(waiting) AS DOUBLE) AS avg_waiting,
       max(waiting) AS max_waiting
FROM kept WHERE waiting IS NOT NULL AND waiting >= 0 GROUP BY 1, 2"""

OBSERVATION_FRESHNESS_SQL = """
WITH d AS (
  SELECT *, (epoch_us(ingested_at) - epoch_us(calculation_timestamp)) / 1e6 AS delay
  FROM waiting_observations)
SELECT CAST(timezone('UTC', ingested_at) + INTERVAL 9 HOUR AS DATE) AS arrival_date,
       count(*) AS arrived, count(*) FILTER (WHERE delay > 86400) AS late,
       avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE waiting IS NULL) AS null_waiting
FROM d GROUP BY 1"""


def category_hour_waiting(spark: SparkSession, root: str) -> DataFrame:
    """Per leaf category (from each place's newest crawl) and Seoul hour: mean queue."""
    categories = latest_state(load(spark, root, "crawl_snapshots")).select(
        "id", category_leaf(F.col("category_name")).alias("category"))
    return O.category_hour_waiting(load(spark, root, "waiting_observations"), categories)

def place_queue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per place and Seoul week: mean queue and its change on the previous observed week."""
    return O.weekly_trend(load(spark, root, "waiting_observations"))


PLACE_QUEUE_TREND_SQL = """
WITH kept AS (
  SELECT id, waiting, calculation_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY id, calculation_timestamp
                                 ORDER BY ingested_at DESC, waiting DESC NULLS LAST) AS rn
    FROM waiting_observations) WHERE rn = 1),
weekly AS (
  SELECT id,
         CAST(date_trunc('week', timezone('UTC', calculation_timestamp) + INTERVAL 9 HOUR)
              AS DATE) AS week_start,
         count(*) AS observations, CAST(avg(waiting) AS DOUBLE) AS avg_waiting
  FROM kept WHERE waiting IS NOT NULL AND waiting >= 0 GROUP BY 1, 2)
SELECT *, lag(avg_waiting) OVER (PARTITION BY id ORDER BY week_start) AS prev_avg_waiting,
       avg_waiting - lag(avg_waiting) OVER (PARTITION BY id ORDER BY week_start) AS change
FROM weekly"""


CATEGORY_HOUR_WAITING_SQL = f"""
WITH kept AS (
  SELECT id, waiting, calculation_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY id, calculation_timestamp
                                 ORDER BY ingested_at DESC, waiting DESC NULLS LAST) AS rn
    FROM waiting_observations) WHERE rn = 1),
latest AS (
  SELECT id, trim(string_split(category_name, '>')[-1]) AS category FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_time DESC, loaded_at DESC,
                                 rating DESC NULLS LAST, place_name, {TIEBREAK_SQL}) AS rn
    FROM crawl_snapshots) WHERE rn = 1)
SELECT l.category,
       CAST(hour(timezone('UTC', k.calculation_timestamp) + INTERVAL 9 HOUR) AS INTEGER) AS hour,
       count(DISTINCT k.id) AS places, count(*) AS observations,
       CAST(avg(k.waiting) AS DOUBLE) AS avg_waiting
FROM kept k JOIN latest l ON k.id = l.id
WHERE k.waiting IS NOT NULL AND k.waiting >= 0
GROUP BY 1, 2"""

SCORE_BACKTEST_SQL = """
WITH seen AS (
  SELECT id, waiting, calculation_timestamp AS seen_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, calculation_timestamp
                                 ORDER BY ingested_at DESC, waiting DESC NULLS LAST) AS rn
    FROM waiting_observations) WHERE rn = 1 AND waiting >= 0),
scores AS (
  SELECT id, calculation_timestamp, unnest(['rec_quality', 'rec_balanced', 'rec_convenience']) AS score,
         round(unnest([rec_quality, rec_balanced, rec_convenience]), 9) AS value
  FROM score_history),
matched AS (
  SELECT s.calculation_timestamp, score, s.id, max(value) AS value, arg_min(waiting, seen_at) AS waiting
  FROM scores s JOIN seen o ON s.id = o.id AND seen_at >= s.calculation_timestamp
       AND date_trunc('hour', seen_at) = date_trunc('hour', s.calculation_timestamp)
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY calculation_timestamp, score ORDER BY value) AS nx,
         row_number() OVER (PARTITION BY calculation_timestamp, score ORDER BY waiting) AS ny FROM matched),
ranked AS (
  SELECT *, avg(nx) OVER (PARTITION BY calculation_timestamp, score, value) AS x,
         avg(ny) OVER (PARTITION BY calculation_timestamp, score, waiting) AS y FROM ordered)
SELECT calculation_timestamp, score, count(*) AS places, CAST(avg(waiting) AS DOUBLE) AS avg_waiting,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranked GROUP BY 1, 2"""
