"""Queue changes over ranges of (place, time), and the state the observation stream keeps of a place."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from queuecast.operators import history as H
from queuecast.plans.history import WAITING_CHANGE_EVENTS_SQL
from queuecast.schemas import WAITING_OBSERVATIONS
from tests.compare import assert_same_rows

START = dt.datetime(2024, 3, 1)


def _observations(spark, folder, rows):
    df = spark.createDataFrame(rows, WAITING_OBSERVATIONS).repartition(4)
    df.coalesce(1).write.parquet(f"{folder}/staged")
    return spark.read.schema(WAITING_OBSERVATIONS).parquet(f"{folder}/staged")


def _one_busy_place(n=4000):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        place = 7 if i % 2 else rng.randrange(100, 130)
        time = START + dt.timedelta(microseconds=rng.randrange(3_600_000_000))
        waiting = rng.choice([None, -1, 0, 1, 1, 2])
        rows += [(place, waiting, time, time + dt.timedelta(seconds=5))] * rng.choice([1, 1, 2])
        if i % 10 == 0:  # superseded later, or at the same moment
            rows.append((place, rng.choice([None, 9]), time, time + dt.timedelta(seconds=rng.choice([5, 60]))))
    return rows


def test_a_busy_place_spreads_over_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        observations = _observations(spark, tmp_path, _one_busy_place())
        ranges = (observations.repartitionByRange("id", "calculation_timestamp")
                  .groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect())
        assert max(row.n for row in ranges) < 0.25 * observations.count()
        events = H.change_events(observations)
        (tmp_path / "tables").mkdir()
        (tmp_path / "tables" / "waiting_observations.parquet").symlink_to(
            next((tmp_path / "staged").glob("*.parquet")))
        assert_same_rows(events, str(tmp_path / "tables"), WAITING_CHANGE_EVENTS_SQL)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_observations_give_no_events(spark):
    assert H.change_events(spark.createDataFrame([], WAITING_OBSERVATIONS)).isEmpty()


class _State:
    """Stands for the state Spark hands to a group."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value
