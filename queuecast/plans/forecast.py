"""Jobs that learn queue lengths, forecast them and check the forecast."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.time import ts_literal
from queuecast.operators import forecast as Q
from queuecast.plans.common import load
from queuecast.session import fresh_folder
from queuecast.sources.store import TableStore

# Only what had arrived by then is learned from: midnight of 1 June in Seoul.
CUTOFF = dt.datetime(2024, 5, 31, 15, tzinfo=dt.timezone.utc)
MODEL_TABLE = "queue_model"


def store_queue_model(store: TableStore, observations: DataFrame, places: DataFrame) -> bool:
    """Fit the queue model and publish it; without observations the stored one stays."""
    return store.publish(Q.fit_queue_model(observations, places), MODEL_TABLE)


def forecast_report(store: TableStore, places: DataFrame, observations: DataFrame) -> DataFrame:
    """The stored model's mean error on ``observations`` beside that of each hour's mean."""
    model = store.read(MODEL_TABLE)
    return Q.forecast_errors(Q.predict_queues(model, places), model, observations)


def _crawled_before(spark: SparkSession, root: str, cutoff: dt.datetime) -> DataFrame:
    crawls = load(spark, root, "crawl_snapshots", "id", "category_name", "update_time", "loaded_at")
    return Q.place_categories(crawls.where(F.col("loaded_at") < ts_literal(cutoff)))


def fitted_store(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> TableStore:
    """A new store holding the model learned from what had arrived by ``cutoff``."""
    database = f"forecast_{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, database, fresh_folder(spark, database))
    observations = load(spark, root, "waiting_observations").where(F.col("ingested_at") < ts_literal(cutoff))
    store.create(MODEL_TABLE, "kind string, id long, category string, hour int, value double, n long")
    store_queue_model(store, observations, _crawled_before(spark, root, cutoff))
    return store


def queue_forecast(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Expected queue length of every place crawled before ``cutoff``, at each Seoul hour of day."""
    store = fitted_store(spark, root, cutoff)
    return Q.predict_queues(store.read(MODEL_TABLE), _crawled_before(spark, root, cutoff))


def queue_forecast_errors(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """How far the forecast is from the queues measured after ``cutoff``, beside the mean of each hour."""
    later = load(spark, root, "waiting_observations").where(F.col("calculation_timestamp") >= ts_literal(cutoff))
    return forecast_report(fitted_store(spark, root, cutoff), _crawled_before(spark, root, cutoff), later)
