"""Job-health jobs: failed and slow runs from the scheduler's logs, and the alert digest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from queuecast.operators import monitoring as M
from queuecast.plans.common import load

AS_OF = dt.datetime(2024, 6, 24, 3, 0, 0, tzinfo=dt.timezone.utc)
LOOKBACK_MINUTES = 60
LONG_RUN_MINUTES = 30


def failed_runs(spark: SparkSession, root: str, as_of=AS_OF,
                minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Job runs that failed within the lookback window, newest first."""
    return M.failed_runs(load(spark, root, "dag_run"), as_of, minutes)


def failed_tasks(spark: SparkSession, root: str, as_of=AS_OF,
                 minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Task attempts that failed within the lookback window, newest first."""
    return M.failed_tasks(load(spark, root, "task_instance"), as_of, minutes)


def long_running_runs(spark: SparkSession, root: str, as_of=AS_OF,
                      minutes: int = LONG_RUN_MINUTES) -> DataFrame:
    """Job runs still running that started at least the threshold ago, oldest first."""
    return M.long_running_runs(load(spark, root, "dag_run"), as_of, minutes)


def alert_digest(spark: SparkSession, root: str, as_of=AS_OF,
                 lookback: int = LOOKBACK_MINUTES, threshold: int = LONG_RUN_MINUTES) -> DataFrame:
    """Ordered alert lines for failed runs, failed tasks and long-running runs."""
    return M.alert_lines(failed_runs(spark, root, as_of, lookback),
                         failed_tasks(spark, root, as_of, lookback),
                         long_running_runs(spark, root, as_of, threshold))


def run_health_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The job-health report: the alert digest with the monitor's default windows."""
    return alert_digest(spark, root, as_of, LOOKBACK_MINUTES, LONG_RUN_MINUTES)


def task_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per job and task: attempts, failures, retries and run times."""
    return M.task_durations(load(spark, root, "task_instance"))


def failure_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Repeated failures of a job as one incident each, with the tasks at fault and the recovery."""
    return M.failure_incidents(load(spark, root, "dag_run"), load(spark, root, "task_instance"))


# Reference SQL (DuckDB dialect) for the default parameters.
FAILED_RUNS_SQL = """
SELECT dag_id, run_id, logical_date,
       CAST(row_number() OVER (ORDER BY logical_date DESC, dag_id, run_id) AS INTEGER) AS position
FROM dag_run
WHERE state = 'failed'
  AND logical_date >= TIMESTAMPTZ '2024-06-24 03:00:00+00' - INTERVAL 60 MINUTE"""

FAILED_TASKS_SQL = """
SELECT dag_id, run_id, task_id, map_index, try_number, start_date,
       CAST(row_number() OVER (ORDER BY start_date DESC, dag_id, run_id, task_id, map_index,
                               try_number) AS INTEGER) AS position
FROM task_instance
WHERE state = 'failed'
  AND start_date >= TIMESTAMPTZ '2024-06-24 03:00:00+00' - INTERVAL 60 MINUTE"""

LONG_RUNNING_RUNS_SQL = """
SELECT dag_id, run_id, start_date,
       CAST(row_number() OVER (ORDER BY start_date, dag_id, run_id) AS INTEGER) AS position
FROM dag_run
WHERE state = 'running'
  AND start_date <= TIMESTAMPTZ '2024-06-24 03:00:00+00' - INTERVAL 30 MINUTE"""

TASK_DURATION_STATS_SQL = """
SELECT dag_id, task_id, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'up_for_retry') AS retried,
       count(duration) AS finished, avg(duration) AS avg_duration, max(duration) AS max_duration
FROM task_instance GROUP BY dag_id, task_id"""


FAILURE_INCIDENTS_SQL = """
WITH runs AS (
  SELECT *, count(*) FILTER (WHERE state = 'success') OVER (
           PARTITION BY dag_id ORDER BY queued_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS incident
  FROM dag_run WHERE state IN ('success', 'failed')),
failed AS (SELECT * FROM runs WHERE state = 'failed')
SELECT arg_min(id, (queued_at, id)) AS first_id, f.dag_id, min(queued_at) AS first_queued_at,
       max(queued_at) AS last_queued_at, count(*) AS failed_runs,
       coalesce((SELECT list(DISTINCT t.task_id ORDER BY t.task_id) FROM task_instance t JOIN failed r
                 ON t.dag_id = r.dag_id AND t.run_id = r.run_id AND t.state = 'failed'
                 WHERE r.dag_id = f.dag_id AND r.incident = f.incident), []) AS failed_tasks,
       EXISTS (SELECT 1 FROM runs r WHERE r.dag_id = f.dag_id AND r.incident = f.incident
               AND r.state = 'success') AS recovered,
       (SELECT max(end_date) FROM runs r WHERE r.dag_id = f.dag_id AND r.incident = f.incident
        AND r.state = 'success') AS recovered_at
FROM failed f GROUP BY f.dag_id, f.incident"""
