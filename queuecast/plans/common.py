"""Defaults shared by the jobs and the table loader they use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from queuecast.operators.clustering import require_valid_model
from queuecast.session import ship_package, use_utc
from queuecast.sources.tables import read_table

# Default run parameters: the crawl day scored, the previous weekly crawl,
# the scoring instant (Seoul noon of the crawl day) and the queue-noise seed.
CRAWL_DATE = dt.date(2024, 6, 24)
PREVIOUS_CRAWL_DATE = dt.date(2024, 6, 17)
AS_OF = dt.datetime(2024, 6, 24, 3, 0, 0, tzinfo=dt.timezone.utc)
PREVIOUS_AS_OF = dt.datetime(2024, 6, 17, 3, 0, 0, tzinfo=dt.timezone.utc)
SEED = 42

# Tie-break columns of the crawl-row precedence, as SQL (see operators.dedup).
TIEBREAK_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "category_name", "category_group_code", "address_name", "road_address_name", "phone", "x",
    "y", "review_count", "blog_count", "hourly_visit", "img_url"))


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read a table from ``root`` in a UTC session whose executors can import this package."""
    use_utc(spark)
    ship_package(spark)
    return read_table(spark, root, name, *columns)


def fitted_model_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The tables model_features and model_centroids; a failed check stops the job."""
    features, centroids = load(spark, root, "model_features"), load(spark, root, "model_centroids")
    require_valid_model(features, centroids)
    return features, centroids
