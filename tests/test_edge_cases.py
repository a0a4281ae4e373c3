"""Cases in which rows arrive late, tie, or are malformed."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from queuecast.functions.hourly import profile_is_valid
from queuecast.operators.clustering import FEATURE_SOURCES, assign_clusters
from queuecast.operators.ranking import global_position
from queuecast.plans import history, places


def test_positions_are_gapless_over_many_rows(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(60_000).select("id", (F.col("id") % 97).alias("score"),
                                          F.repeat(F.lit("x"), 50).alias("name"))
        ranked = global_position(rows, [F.col("score").desc(), F.col("id").asc()], partitions=7)
        found = ranked.select("position", "score", "id").orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r["position"] for r in found] == list(range(1, 60_001))
    assert found == sorted(found, key=lambda r: (-r["score"], r["id"]))


def test_hourly_profile_rejects_text_after_the_list(spark):
    good = "[" + ", ".join(["1.5"] * 24) + "]"
    texts = [good, good + " [2]", good + "]", "[" + good + "]", good.replace("1.5", "NaN", 1), good.replace("1.5", "101", 1)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(profile_is_valid(F.col("t"))).collect()
    assert [r[0] for r in found] == [True] + [False] * 5


def test_centre_of_the_wrong_length_stops_the_job(spark):
    features = spark.createDataFrame([(0, "category_a", 0.0, 1.0), (1, "category_b", 0.0, 1.0)],
                                     "position int, name string, offset double, scale double")
    short = spark.createDataFrame([(0, [1.0])], "cluster int, center array<double>")
    place = spark.range(1).select("id", F.lit("a").alias("level2"), *[F.lit(1.0).alias(c) for c in FEATURE_SOURCES.values()])
    with pytest.raises(Exception, match="does not match the model features"):
        assign_clusters(place, features, short).collect()
