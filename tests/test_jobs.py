"""Jobs with sinks: incremental history, staged publishing and CSV snapshots."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from queuecast.operators import history as H
from queuecast.plans import history, ingest
from queuecast.plans.common import load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(spark, store, table):
    """Data files of a table and when each was written."""
    return {path: os.stat(path.removeprefix("file:").replace("///", "/")).st_mtime_ns
            for path in store.read(table).inputFiles()}


def test_history_refresh_counts(spark, sf0001):
    counts = {r.table_name: r.row_count for r in history.history_refresh(spark, sf0001).collect()}
    assert counts["fact_waiting_event"] == history.waiting_change_events(spark, sf0001).count()
    assert counts["hist_rating"] == history.rating_history(spark, sf0001).count()
    assert set(counts) == set(history.HISTORY_TABLES)


def test_late_repair_rebuilds_full_events(spark, sf001):
    obs = load(spark, sf001, "waiting_observations")
    repair = history.waiting_events_late_repair(spark, sf001)
    cut = F.lit(history.LATE_REPAIR_CUT.replace(tzinfo=None))
    first = H.change_events(obs.filter(F.col("ingested_at") < cut))
    mark = first.agg(F.max("measured_at")).first()[0]
    incremental = first.unionByName(H.change_events(obs).filter(F.col("measured_at") > F.lit(mark)))
    repaired = H.apply_event_repair(incremental, repair)
    assert _rows(repaired) == _rows(H.change_events(obs))
    assert repair.count() > 0


def test_place_snapshot_load_round_trips_the_day(spark, odd):
    loaded = ingest.place_snapshot_load(spark, odd)
    day = load(spark, odd, "crawl_snapshots").filter(
        F.col("update_time") == F.lit(dt.date(2024, 6, 24))).drop("loaded_at")
    assert _rows(loaded) == _rows(day)


def test_estimate_accuracy_uses_the_estimate_of_the_newest_crawl(spark, sf0001):
    from queuecast.operators.observations import estimate_accuracy
    from queuecast.operators.places import kept_crawls, with_place_fields
    from queuecast.plans import places
    from queuecast.plans.common import AS_OF
    # Every place is observed once with a queue of 2, at the instant of the estimate.
    estimates = places.queue_estimate(spark, sf0001)
    instant = F.lit(AS_OF).alias("calculation_timestamp")
    observed = estimates.select("id", F.lit(2).alias("waiting"), instant, F.lit(AS_OF).alias("ingested_at"))
    expected = estimates.join(places.category_levels(spark, sf0001), "id").groupBy("level2").agg(
        F.count("*"), F.avg("expected_waiting"), F.avg(F.abs(F.col("expected_waiting") - 2)))
    crawls = with_place_fields(kept_crawls(load(spark, sf0001, "crawl_snapshots")))
    found = estimate_accuracy(observed, crawls).collect()
    assert {r.hour for r in found} == {12} and {r.avg_observed for r in found} == {2.0}
    got = {r.category: (r.observations, r.avg_expected, r.mean_abs_error) for r in found}
    assert got.keys() == {r[0] for r in expected.collect()}
    assert all(got[r[0]] == pytest.approx(tuple(r)[1:]) for r in expected.collect())
