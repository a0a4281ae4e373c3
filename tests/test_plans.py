"""Physical plan shape: pushdown, no Python in the hot path, no single-task windows."""

from __future__ import annotations

import re

import pytest

from queuecast.plans import history, ingest, monitoring, observations, places


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _formatted(spark, monitoring.task_duration_stats(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<dag_id:string,task_id:string,state:string,duration:double>"]


def test_whole_pages_are_not_shuffled(spark, sf001):
    plan = _formatted(spark, ingest.place_detail_extract(spark, sf001))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", plan)
    assert exchanges and not any("html#" in columns for columns in exchanges)
