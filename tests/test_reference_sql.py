"""Queries against their reference SQL (DuckDB) on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from queuecast.plans import history, ingest, monitoring, observations, places

from .compare import assert_same_rows

CASES = [
    (history.waiting_change_events, history.WAITING_CHANGE_EVENTS_SQL),
    (history.waiting_daily_snapshot, history.WAITING_DAILY_SNAPSHOT_SQL),
    (history.busiest_places_daily, history.BUSIEST_PLACES_DAILY_SQL),
    (history.rating_history, history.RATING_HISTORY_SQL),
    (history.name_history, history.NAME_HISTORY_SQL),
    (history.rating_change_summary, history.RATING_CHANGE_SUMMARY_SQL),
    (history.place_version_history, history.PLACE_VERSION_HISTORY_SQL),
    (observations.score_backtest, observations.SCORE_BACKTEST_SQL),
    (observations.waiting_hour_profile, observations.WAITING_HOUR_PROFILE_SQL),
    (observations.observation_freshness, observations.OBSERVATION_FRESHNESS_SQL),
    (observations.category_hour_waiting, observations.CATEGORY_HOUR_WAITING_SQL),
    (observations.place_queue_trend, observations.PLACE_QUEUE_TREND_SQL),
    (places.snapshot_latest_state, places.SNAPSHOT_LATEST_STATE_SQL),
    (places.address_region_city, places.ADDRESS_REGION_CITY_SQL),
    (places.category_levels, places.CATEGORY_LEVELS_SQL),
    (places.popularity_scores, places.POPULARITY_SCORES_SQL),
    (places.score_drift, places.SCORE_DRIFT_SQL),
    (monitoring.task_duration_stats, monitoring.TASK_DURATION_STATS_SQL),
    (monitoring.failure_incidents, monitoring.FAILURE_INCIDENTS_SQL),
    (monitoring.failed_runs, monitoring.FAILED_RUNS_SQL),
    (monitoring.failed_tasks, monitoring.FAILED_TASKS_SQL),
    (monitoring.long_running_runs, monitoring.LONG_RUNNING_RUNS_SQL),
    (ingest.keyword_request_grid, ingest.KEYWORD_REQUEST_GRID_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), root, sql)
