"""Failures in sliding 60-minute windows, every 10 minutes, from the scheduler's logs.

A stateful streaming aggregation with no watermark, so no row is ever dropped
as late; each trigger emits the windows it changed (update mode) and they are
upserted into a keyed change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.operators.monitoring import failure_windows
from queuecast.schemas import DAG_RUN, TASK_INSTANCE
from queuecast.streaming.changelog import ChangeLog, compact_periodically, read_stream


class FailureWindows:
    """Failed job runs per job, by logical date."""

    log_schema, time, keys, count = DAG_RUN, "logical_date", ["dag_id"], "failed_runs"

    def __init__(self, spark: SparkSession, state: str, length: str = "60 minutes",
                 slide: str = "10 minutes", compact_every: int = 100):
        self.spark = spark
        names = "".join(f"{key} string, " for key in self.keys)
        self.windows = ChangeLog(spark, f"{state}/windows", ["window_start", *self.keys],
                                 f"window_start timestamp, window_end timestamp, {names}{self.count} bigint")
        self.length, self.slide = length, slide
        self.checkpoint = f"{state}/_checkpoint"
        self.compact_every = compact_every

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.append(batch, batch_id)
        compact_periodically(batch_id, self.compact_every, self.windows)

    def run(self, source: str, files_per_trigger: int = 1) -> None:
        stream = read_stream(self.spark, source, self.log_schema, files_per_trigger)
        counts = failure_windows(stream, self.time, self.keys, self.count, self.length, self.slide)
        query = (counts.writeStream.outputMode("update")
                 .foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                 .queryName(self.count).trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


class TaskFailureWindows(FailureWindows):
    """Failed task attempts per job and task, by start time."""

    log_schema, time, keys, count = TASK_INSTANCE, "start_date", ["dag_id", "task_id"], "failed_attempts"
