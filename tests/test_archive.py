"""Incidents, place versions and the score backtest on small hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from queuecast.operators.backtest import score_backtest
from queuecast.operators.history import place_versions
from queuecast.operators.monitoring import failure_incidents


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, day, hour, minute, tzinfo=dt.timezone.utc)


def test_incidents_span_days_and_skip_running_runs(spark):
    states = ["failed", "failed", "running", "failed", "success", "success", "failed"]
    runs = spark.createDataFrame(
        [(i, "load", f"r{i}", state, at(1 + i // 2, i), at(1 + i // 2, i, 5) if i != 5 else None)
         for i, state in enumerate(states)] + [(9, "other", "r0", "success", at(1, 0), None)],
        "id long, dag_id string, run_id string, state string, queued_at timestamp, end_date timestamp")
    tasks = spark.createDataFrame(
        [("load", "r3", "write", "failed"), ("load", "r0", "read", "failed"), ("load", "r1", "read", "failed"),
         ("load", "r4", "check", "failed"), ("load", "r0", "plan", "success"), ("other", "r0", "x", "failed")],
        "dag_id string, run_id string, task_id string, state string")
    found = failure_incidents(runs, tasks).orderBy("first_id").drop(
        "first_queued_at", "last_queued_at", "recovered_at").collect()
    assert [tuple(row) for row in found] == [(0, "load", 3, ["read", "write"], True), (6, "load", 1, [], False)]
    assert failure_incidents(runs.limit(0), tasks).count() == 0


def test_versions_ignore_case_space_and_missing_weeks(spark):
    names = ["Cafe A", " cafe  a", None, "", "Cafe A"]
    rows = spark.createDataFrame(
        [(1, dt.date(2024, 6, 1 + 7 * i), name, "c", None, "r", "") for i, name in enumerate(names) if i < 4]
        + [(1, dt.date(2024, 7, 20), names[4], "C", "", "r", None)],
        "id long, update_time date, place_name string, category_name string, address_name string, "
        "road_address_name string, phone string")
    found = place_versions(rows).orderBy("valid_from").select("valid_from", "valid_to", "crawls", "place_name").collect()
    assert [tuple(row) for row in found] == [
        (dt.date(2024, 6, 1), dt.date(2024, 6, 15), 2, " cafe  a"),
        (dt.date(2024, 6, 15), dt.date(2024, 7, 20), 2, ""),
        (dt.date(2024, 7, 20), None, 1, "Cafe A")]


def test_backtest_ranks_ties_and_takes_the_first_queue_of_the_hour(spark):
    scores = spark.createDataFrame(
        [(i, score, None, float("nan") if i else 0.5, at(1, 3, 10)) for i, score in enumerate([0.1, 0.2, 0.2, 0.9])],
        "id long, rec_quality double, rec_balanced double, rec_convenience double, calculation_timestamp timestamp")
    seen = spark.createDataFrame(
        [(0, 9, at(1, 3, 10)), (0, 1, at(1, 3, 20)), (1, 0, at(1, 3, 5)), (1, 5, at(1, 3, 30)), (2, -1, at(1, 3, 11)),
         (2, 5, at(1, 3, 59)), (3, 2, at(1, 3, 40)), (3, 7, at(1, 4, 0))],
        "id long, waiting int, calculation_timestamp timestamp").withColumn("ingested_at", F.lit(at(2, 0)))
    found = {row.score: row for row in score_backtest(scores, seen).collect()}
    assert found.keys() == {"rec_quality", "rec_convenience"}
    quality, single = found["rec_quality"], found["rec_convenience"]
    # Ranks by score 1, 2.5, 2.5, 4 and by queue 4, 2.5, 2.5, 1.
    assert (quality.places, quality.avg_waiting) == (4, 5.25) and abs(quality.rank_correlation + 1) < 1e-12
    assert (single.places, single.avg_waiting, single.rank_correlation) == (1, 9.0, None)
