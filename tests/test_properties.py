"""Properties over generated inputs, and results that must not depend on partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuecast.functions import scoring
from queuecast.operators import places
from queuecast.operators.scoring import with_recommendations
from queuecast.plans.common import AS_OF, CRAWL_DATE, SEED, load

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

profiles = st.lists(st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
                    min_size=24, max_size=24)


cases = st.tuples(st.floats(0, 50, allow_nan=False), st.floats(0, 1, allow_nan=False),
                  st.floats(-6, 6, allow_nan=False))


@SETTINGS
@given(st.lists(cases, min_size=1, max_size=60))
def test_queue_estimate_is_bounded_by_visitors(spark, batch):
    df = spark.createDataFrame(batch, "b double, r double, z double")
    v = scoring.current_visitors(F.col("b"), F.col("r"))
    e = scoring.expected_waiting(v, F.col("r"))
    rows = df.select(v.alias("v"), scoring.noisy_waiting(e, v, F.col("z")).alias("w")).collect()
    for r in rows:
        assert 0 <= r.w <= math.floor(r.v + 1e-9)


def _scores(snapshots):
    day = places.with_place_fields(places.days_places(snapshots, CRAWL_DATE))
    return with_recommendations(day, AS_OF, SEED).select(
        "id", "hour_ratio", "waiting", "rec_quality", "rec_balanced", "rec_convenience")


def test_scores_ignore_partitioning_and_row_order(spark, odd):
    snapshots = load(spark, odd, "crawl_snapshots")
    plain = sorted(tuple(r) for r in _scores(snapshots).collect())
    shuffled = snapshots.repartition(7).orderBy(F.rand(3))
    other = sorted(tuple(r) for r in _scores(shuffled).collect())
    assert plain == other
    assert all(0.0 <= r[1] <= 1.0 for r in plain)
