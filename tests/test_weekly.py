"""The weekly chain, its funnel counts and the bucketed serving table."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

import pytest

from queuecast.operators import clustering, places
from queuecast.plans.common import fitted_model_tables
from queuecast.plans.ingest import place_ingest
from queuecast.session import fresh_folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _reply(response_id, run_id, page, documents, is_end=False):
    body = documents if documents is None else json.dumps({
        "documents": [{"id": str(i), "place_name": "made up", "category_group_code": code} for i, code in documents],
        "meta": {"is_end": is_end}})
    return (response_id, run_id, dt.datetime(2024, 1, 1), "d", 0, "c", 0, page, "d c", body)


def test_a_fitted_model_serves_once_written(spark, sf0001):
    from queuecast.plans import places as jobs
    folder = fresh_folder(spark, "model")
    model = jobs.fit_model(spark, sf0001, k=3)
    jobs.write_model(model, folder)
    written = fitted_model_tables(spark, folder)
    sizes = clustering.assign_clusters(jobs.day_places(spark, sf0001), *written).groupBy("cluster").count()
    assert dict(map(tuple, sizes.collect())) == {row.cluster: row.size for row in model.sizes.collect()}
