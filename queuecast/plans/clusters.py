"""Replacing the stored place clustering by a new fit."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators.clustering import FEATURE_SOURCES, assign_clusters, require_valid_model
from queuecast.operators.model_fit import fit_clusters
from queuecast.operators.renumbering import renumbered
from queuecast.plans.common import CRAWL_DATE, fitted_model_tables
from queuecast.plans.places import day_places, write_model
from queuecast.session import ensure_checkpoint_dir, fresh_folder
from queuecast.sources.store import TableStore

CURRENT_MODEL = "current_cluster_model"


def _clustered(places: DataFrame, model: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
    return assign_clusters(places, *model).withColumnRenamed("cluster", name).drop("distance")


def refresh_model(spark: SparkSession, root: str, store: TableStore,
                  crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Fit a new clustering on the day's places and put it into use; returns each place's old and new cluster.

    Both model tables are written to a folder of their own. Only then is the one-row table
    ``current_cluster_model`` that names the folder replaced, so readers never see tables of
    two models. With fewer distinct places than clusters there are no rows; then, and when
    the fit or a model check fails, the model in use stays.
    """
    stored = fitted_model_tables(spark, root)
    k = stored[1].count()
    ensure_checkpoint_dir(spark)
    inputs = [*FEATURE_SOURCES.values(), "level2"]
    places = day_places(spark, root, crawl_date).select("id", *inputs).checkpoint()  # read by every step of the fit
    if places.select(*inputs).distinct().limit(k).count() < k:
        return spark.createDataFrame([], "id long, old_cluster short, new_cluster short")
    model = fit_clusters(places, k)
    before = _clustered(places, stored, "old_cluster")
    both = _clustered(before, (model.features, model.centroids), "new_cluster")
    model = replace(model, centroids=renumbered(model.centroids, both, k))
    require_valid_model(model.features, model.centroids)
    folder = fresh_folder(spark, "cluster-model")
    write_model(model, folder)
    store.publish(spark.createDataFrame([(folder,)], "folder string"), CURRENT_MODEL)
    return _clustered(before, current_model(store), "new_cluster").select(
        "id", F.col("old_cluster").cast("short"), F.col("new_cluster").cast("short"))


def current_model(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The tables model_features and model_centroids of the model in use."""
    return fitted_model_tables(store.spark, store.read(CURRENT_MODEL).first()["folder"])


def cluster_model_refresh(spark: SparkSession, root: str, crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Replace the clustering by one fitted on the day's places, keeping cluster numbers stable."""
    store = TableStore(spark, f"clusters_{uuid.uuid4().hex[:12]}", fresh_folder(spark, "clusters"))
    return refresh_model(spark, root, store, crawl_date)
