"""Job-health reports from the scheduler's run and task logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.time import format_local_time, ts_literal
from queuecast.operators.ranking import global_position

SECTIONS = ["failed_runs", "failed_tasks", "long_running"]


def failed_runs(dag_run: DataFrame, as_of: dt.datetime, minutes: int = 60) -> DataFrame:
    """Runs in state 'failed' with logical_date at or after as_of - minutes, newest first."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    rows = dag_run.filter((F.col("state") == "failed") & (F.col("logical_date") >= since)) \
        .select("dag_id", "run_id", "logical_date")
    return global_position(rows, [F.col("logical_date").desc(), F.col("dag_id").asc(),
                                  F.col("run_id").asc()])


def failed_tasks(task_instance: DataFrame, as_of: dt.datetime, minutes: int = 60) -> DataFrame:
    """Task attempts in state 'failed' started at or after as_of - minutes, newest first."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    rows = task_instance.filter((F.col("state") == "failed") & (F.col("start_date") >= since)) \
        .select("dag_id", "run_id", "task_id", "map_index", "try_number", "start_date")
    return global_position(rows, [F.col("start_date").desc()] + [
        F.col(c).asc() for c in ("dag_id", "run_id", "task_id", "map_index", "try_number")])


def long_running_runs(dag_run: DataFrame, as_of: dt.datetime, minutes: int = 30) -> DataFrame:
    """Runs still 'running' that started at or before as_of - minutes, oldest first."""
    until = ts_literal(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    rows = dag_run.filter((F.col("state") == "running") & (F.col("start_date") <= until)) \
        .select("dag_id", "run_id", "start_date")
    return global_position(rows, [F.col("start_date").asc(), F.col("dag_id").asc(),
                                  F.col("run_id").asc()])


def alert_lines(runs: DataFrame, tasks: DataFrame, slow: DataFrame) -> DataFrame:
    """Alert digest lines: one per input row, in three sections, times in Seoul time."""
    a = runs.select(F.lit("failed_runs").alias("section"), F.col("position").alias("line_no"),
                    F.format_string("• `%s` @ %s", "dag_id", format_local_time(F.col("logical_date")))
                    .alias("line"))
    b = tasks.select(F.lit("failed_tasks").alias("section"), F.col("position").alias("line_no"),
                     F.format_string("• `%s.%s` @ %s", "dag_id", "task_id",
                                     format_local_time(F.col("start_date"))).alias("line"))
    c = slow.select(F.lit("long_running").alias("section"), F.col("position").alias("line_no"),
                    F.format_string("• `%s` (시작: %s)", "dag_id", format_local_time(F.col("start_date")))
                    .alias("line"))
    return a.unionByName(b).unionByName(c)


def task_durations(task_instance: DataFrame) -> DataFrame:
    """Per (job, task): attempts, failures, retries, finished attempts and run times."""
    d = F.col("duration")
    return task_instance.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("state") == "up_for_retry", 1)).alias("retried"),
        F.count(d).alias("finished"),
        F.avg(d).alias("avg_duration"),
        F.max(d).alias("max_duration"))


def failure_windows(log: DataFrame, time: str = "logical_date", keys: Sequence[str] = ("dag_id",),
                    count: str = "failed_runs", length: str = "60 minutes",
                    slide: str = "10 minutes") -> DataFrame:
    """Failed log rows per key in sliding windows over ``time``; works on tables and streams."""
    failed = log.filter((F.col("state") == "failed") & F.col(time).isNotNull())
    return failed.groupBy(F.window(time, length, slide), *keys).agg(
        F.count(F.lit(1)).alias(count)).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *keys, count)


def failure_incidents(dag_run: DataFrame, task_instance: DataFrame) -> DataFrame:
    """One row per incident: the failed runs of a job between two successful ones, with its recovery.

    Runs are taken in order of queued_at, then id; those neither failed nor
    successful are passed over. An incident is named by the number of successful
    runs before it, counted within each day and carried over the days, so a job
    with very many runs spreads over tasks.
    """
    succeeded = F.col("state") == "success"
    runs = dag_run.filter(F.col("state").isin("success", "failed")).select(
        "id", "dag_id", "run_id", "state", "queued_at", "end_date", F.to_date("queued_at").alias("_day"))
    earlier_days = Window.partitionBy("dag_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("dag_id", "_day").agg(F.count_if(succeeded).alias("_count")).select(
        "dag_id", "_day", F.coalesce(F.sum("_count").over(earlier_days), F.lit(0)).alias("_before"))
    same_day = Window.partitionBy("dag_id", "_day").orderBy("queued_at", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    # A successful run has the same number as the failed ones that it ends.
    numbered = runs.join(days, ["dag_id", "_day"]).withColumn(
        "_incident", F.col("_before") + F.coalesce(F.count_if(succeeded).over(same_day), F.lit(0)))

    failed = F.col("state") == "failed"
    incidents = numbered.groupBy("dag_id", "_incident").agg(
        F.min(F.when(failed, F.struct("queued_at", "id"))).alias("_first"),
        F.max(F.when(failed, F.col("queued_at"))).alias("last_queued_at"),
        F.count_if(failed).alias("failed_runs"),
        F.max(succeeded).alias("recovered"),
        F.max(F.when(succeeded, F.col("end_date"))).alias("recovered_at")).filter("failed_runs > 0")
    tasks = (numbered.filter(failed).select("dag_id", "run_id", "_incident")
             .join(task_instance.filter(failed).select("dag_id", "run_id", "task_id"), ["dag_id", "run_id"])
             .groupBy("dag_id", "_incident").agg(F.sort_array(F.collect_set("task_id")).alias("_tasks")))
    return incidents.join(tasks, ["dag_id", "_incident"], "left").select(
        F.col("_first.id").alias("first_id"), "dag_id", F.col("_first.queued_at").alias("first_queued_at"),
        "last_queued_at", "failed_runs",
        F.coalesce("_tasks", F.array().cast("array<string>")).alias("failed_tasks"), "recovered", "recovered_at")
