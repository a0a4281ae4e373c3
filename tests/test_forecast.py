"""Queue forecasts: their error on later observations, and what places without observations get."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuecast.functions.time import ts_literal
from queuecast.operators import forecast as Q
from queuecast.plans import forecast
from queuecast.plans.common import load
from queuecast.schemas import WAITING_OBSERVATIONS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_error_is_at_most_half_that_of_hourly_means(spark, request, folder):
    row = forecast.queue_forecast_errors(spark, request.getfixturevalue(folder)).first()
    assert row.observations > 10_000
    assert row.forecast_error <= 0.5 * row.hourly_mean_error


def test_every_crawled_place_has_24_hours(spark, sf0001):
    found = forecast.queue_forecast(spark, sf0001)
    crawled = load(spark, sf0001, "crawl_snapshots").where(F.col("loaded_at") < ts_literal(forecast.CUTOFF))
    assert found.count() == found.select("id", "hour").distinct().count() == 24 * crawled.select("id").distinct().count()
    assert found.where("predicted_waiting >= 0 and predicted_waiting < 1e6 and hour between 0 and 23").count() == found.count()


def _observed(place, waiting, hour, day):
    time = dt.datetime(2024, 1, day, hour)
    return place, waiting, time, time


def test_sparse_places_follow_their_category(spark):
    # Noon in Seoul is 3:00 here. Place 1 is busy at noon; 2 is seen once, 3 never.
    rows = [_observed(1, 10, 3, day) for day in range(1, 21)] + [_observed(1, 0, 15, day) for day in range(1, 21)]
    rows += [_observed(2, 10, 3, 1), _observed(9, 2, 3, 1), _observed(1, -1, 3, 25), _observed(1, None, 3, 26)]
    observations = spark.createDataFrame(rows, WAITING_OBSERVATIONS)
    places = spark.createDataFrame([(1, "noodles"), (2, "noodles"), (3, "noodles"), (4, None), (9, "tea")],
                                   "id long, category string")
    model = Q.fit_queue_model(observations, places)
    found = {(row.id, row.hour): row.predicted_waiting for row in Q.predict_queues(model, places).collect()}
    assert found[1, 12] == pytest.approx(10) and found[1, 0] == 0
    assert found[2, 12] == pytest.approx(10) and found[3, 12] == pytest.approx(10)
    assert found[4, 12] == pytest.approx(212 / 22)  # no category: the mean of all places
    assert found[9, 12] == pytest.approx(2) and found[3, 7] == 0
    assert Q.predict_queues(Q.fit_queue_model(observations.limit(0), places), places).count() == 24 * 5


def test_later_observations_are_not_learned(spark, sf0001):
    model = forecast.fitted_store(spark, sf0001).read(forecast.MODEL_TABLE).where("kind = 'hour'")
    early = load(spark, sf0001, "waiting_observations").where(F.col("ingested_at") < ts_literal(forecast.CUTOFF))
    assert model.agg(F.sum("n")).first()[0] == Q.counted_observations(early).count()
