"""Hand-worked cases for the column functions and operators."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from queuecast.functions import hourly, scoring, text
from queuecast.functions.time import local_day
from queuecast.operators import history, monitoring, places
from queuecast.operators.ranking import global_position
from queuecast.operators.scoring import with_hour_ratio

UTC = dt.timezone.utc


def test_popularity_scores(spark):
    df = spark.createDataFrame([(99, 9, 4.5), (0, 0, 3.0), (None, None, None)],
                               "review_count int, blog_count int, rating double")
    base = scoring.base_population(F.col("review_count"), F.col("blog_count"))
    rows = df.select(scoring.round_half_away(base, 4, 18).alias("b"),
                     scoring.round_half_away(scoring.quality_score(base, F.col("rating")), 4, 18)
                     .alias("q")).collect()
    assert [(float(r.b), float(r.q)) for r in rows] == [(6.2170, 27.9764), (0.0, 0.0), (0.0, 0.0)]


@pytest.mark.parametrize("value,valid", [
    (None, False), ("oops", False), ("None", False), ("", False), ("[nan, nan]", False),
    ("[1, 2]", False), (json.dumps([1.5] * 25), False), (json.dumps([101] * 24), False),
    ("[" + ", ".join(["NaN"] * 24) + "]", False), (json.dumps(["1"] * 24), False),
    (json.dumps([None] * 24), False), (json.dumps(list(range(24))), True),
    (" [ " + " , ".join(["12.5"] * 24) + " ] ", True),
])
def test_profile_parsing(spark, value, valid):
    df = spark.createDataFrame([(value,)], "h string")
    row = df.select(hourly.profile_is_valid(F.col("h")).alias("ok"),
                    hourly.parse_profile(F.col("h")).alias("p")).first()
    assert row.ok is valid
    assert len(row.p) == 24
    if not valid:
        assert row.p == [0.0] * 24


def test_hour_columns_truncate_and_dayparts(spark):
    df = spark.createDataFrame([(json.dumps([h + 0.9 for h in range(24)]),)], "hourly_visit string")
    out = df.select(*hourly.hour_columns(hourly.parse_profile(F.col("hourly_visit"))))
    assert out.first().time12 == 12
    sums = out.select(*hourly.daypart_sums()).first()
    assert (sums.breakfast, sums.lunch, sums.dinner, sums.late_night, sums.over_night) == \
        (40, 65, 95, 67, 14)


def test_category_levels(spark):
    df = spark.createDataFrame([("음식점 > 한식 > 국밥",), ("음식점",), ("음식점>한식>국밥 ",),
                                ("음식점 >  한식 > 국밥",), (None,)], "c string")
    rows = df.select(text.category_level2(F.col("c")).alias("l2"),
                     text.category_leaf(F.col("c")).alias("leaf"),
                     text.category_leaf_exact(F.col("c")).alias("exact")).collect()
    assert [(r.l2, r.leaf) for r in rows] == [
        ("한식", "국밥"), (None, "음식점"), ("한식", "국밥"), ("한식", "국밥"), (None, None)]
    assert [r.exact for r in rows] == ["국밥", "음식점", "음식점>한식>국밥 ", "국밥", None]


def test_address_parts(spark):
    df = spark.createDataFrame([("한빛 청솔구 솔가람동 12",), ("한빛",), (" 한빛  청솔구",), (None,)],
                               "a string")
    rows = df.select(text.address_part(F.col("a"), 0).alias("r"),
                     text.address_part(F.col("a"), 1).alias("c"),
                     text.address_part_or_empty(F.col("a"), 1).alias("c_sql")).collect()
    assert [(r.r, r.c) for r in rows] == [("한빛", "청솔구"), ("한빛", None), ("", "한빛"),
                                          (None, None)]
    assert [r.c_sql for r in rows] == ["청솔구", "", "한빛", None]


def test_hour_ratio_min_max(spark):
    as_of = dt.datetime(2024, 6, 24, 3, tzinfo=UTC)  # Seoul hour 12
    df = spark.createDataFrame([(1, 10), (2, 30), (3, 50)], "id long, time12 int")
    got = {r.id: r.hour_ratio for r in with_hour_ratio(df, as_of).collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 1.0}
    flat = spark.createDataFrame([(1, 7), (2, 7)], "id long, time12 int")
    assert [r.hour_ratio for r in with_hour_ratio(flat, as_of).collect()] == [0.0, 0.0]


@pytest.mark.parametrize("base,z,visitors,expected,waiting", [
    (8.0, 0.0, 10.0, 4.0, 4), (8.0, -3.0, 10.0, 4.0, 0), (8.0, 4.0, 10.0, 4.0, 10),
    (0.5, 1.0, 0.625, 0.0, 0),
])
def test_queue_estimate(spark, base, z, visitors, expected, waiting):
    df = spark.createDataFrame([(base, 0.5, z)], "b double, r double, z double")
    v = scoring.current_visitors(F.col("b"), F.col("r"))
    e = scoring.expected_waiting(v, F.col("r"))
    row = df.select(v.alias("v"), e.alias("e"), scoring.noisy_waiting(e, v, F.col("z")).alias("w")) \
        .first()
    assert (row.v, row.e, row.w) == (visitors, expected, waiting)


def test_keyed_normal_matches_box_muller(spark):
    digest = hashlib.md5(b"42-37182818-1719198000").hexdigest()
    u1 = (int(digest[:8], 16) + 0.5) / 2 ** 32
    u2 = (int(digest[8:16], 16) + 0.5) / 2 ** 32
    expected = math.sqrt(-2 * math.log(u1)) * math.cos(2 * math.pi * u2)
    df = spark.createDataFrame([(37182818,)], "id long")
    z = df.select(scoring.keyed_normal(42, F.col("id"), 1719198000).alias("z")).first().z
    assert z == pytest.approx(expected, abs=1e-12)


def test_recommendation_scores(spark):
    df = spark.createDataFrame([(30.0, 20.0, 10)], "q double, v double, w int")
    norms = [scoring.saturating_norm(F.col("q"), 10), scoring.saturating_norm(F.col("v"), 20),
             scoring.saturating_norm(F.col("w"), 10)]
    row = df.select(*[n.alias(f"n{i}") for i, n in enumerate(norms)],
                    *[scoring.weighted_score(*norms, w).alias(k)
                      for k, w in scoring.SCORE_WEIGHTS.items()]).first()
    assert (row.n0, row.n1, row.n2) == (0.75, 0.5, 0.5)
    assert row.rec_quality == pytest.approx(0.45)
    assert row.rec_balanced == pytest.approx(0.35)
    assert row.rec_convenience == pytest.approx(0.075)


# Page markup below is made up for the test.
PAGE = ('<div><span class="num_star"> 4.5 </span><a><span class="info_tit">블로그</span>'
        '<span class="info_num">7</span></a><a><span class="info_tit"> 후기</span>'
        '<span class="info_num">1,234</span></a></div><div class="inner_board">'
        '<img src="data:image/gif;base64,AAAA" alt="x"><img src="//cdn.example.test/a.jpg">'
        '<img src="/b.jpg"></div>')


def _chart(height, width, bars):
    """A white BGR image with blue bars: {column: top_y} filled down to the last row."""
    import numpy as np
    px = np.full((height, width, 3), 255, dtype=np.uint8)
    for col, top in bars.items():
        px[top:, col] = (230, 160, 100)
    return bytes(px.tobytes())


def _reply(run, d, c, page, docs, is_end):
    body = None if docs is None else json.dumps(
        {"documents": docs, "meta": {"is_end": is_end}}, ensure_ascii=False)
    return Row(response_id=run * 1000 + d * 100 + c * 10 + page, run_id=run,
               requested_at=dt.datetime(2024, 1, 1, 3), district="d", district_idx=d,
               category="c", category_idx=c, page=page, query="d c", body=body)


def _obs(spark, rows):
    return spark.createDataFrame(rows, "id long, waiting int, calculation_timestamp timestamp, "
                                       "ingested_at timestamp")


def test_change_events_example(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    values = [3, 3, 5, None, 5, 5]
    rows = [(1, v, t0 + dt.timedelta(hours=7 * i), t0 + dt.timedelta(hours=7 * i, minutes=1))
            for i, v in enumerate(values)]
    rows.append((1, 9, t0, t0))  # superseded: an earlier arrival for the first instant
    got = history.change_events(_obs(spark, rows)).orderBy("measured_at").collect()
    assert [(r.waiting_count, r.measured_at) for r in got] == [
        (3, rows[0][2]), (5, rows[2][2]), (5, rows[4][2])]
    key = hashlib.md5(b"1-2024-01-01 10:00:00.000000").hexdigest()
    assert got[0].event_id == key


def test_change_events_match_plain_window_for_a_busy_place(spark):
    import random
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        ts = t0 + dt.timedelta(seconds=rnd.randrange(0, 10 * 86400), microseconds=i)
        rows.append((1 if i % 3 else rnd.randrange(2, 5), rnd.choice([None, 0, 1, 1, 2, -1]),
                     ts, ts + dt.timedelta(seconds=5)))
    obs = _obs(spark, rows)
    got = {r.event_id for r in history.change_events(obs).collect()}
    expected = set()
    by_id = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2])):
        by_id.setdefault(r[0], []).append(r)
    for pid, seq in by_id.items():
        prev, first = None, True
        for _, w, ts, _ in seq:
            if first or prev is None or (w is not None and w != prev):
                expected.add(hashlib.md5(f"{pid}-{ts:%Y-%m-%d %H:%M:%S.%f}".encode()).hexdigest())
            prev, first = w, False
    assert got == expected


def test_daily_waiting_and_local_day(spark):
    events = spark.createDataFrame(
        [(1, 3, dt.datetime(2024, 1, 1, 15)), (1, 5, dt.datetime(2024, 1, 2, 2)),
         (1, 6, dt.datetime(2024, 1, 2, 14, 59, 59)), (1, None, dt.datetime(2024, 1, 1, 14))],
        "restaurant_id long, waiting_count int, measured_at timestamp")
    rows = {r.snapshot_date: r for r in history.daily_waiting(events).collect()}
    day = rows[dt.date(2024, 1, 2)]
    assert round(day.avg_waiting, 4) == 4.6667 and day.max_waiting == 6
    assert day.waiting_event_count == 3
    first = rows[dt.date(2024, 1, 1)]
    assert first.avg_waiting is None and first.waiting_event_count == 1
    days = spark.createDataFrame([(dt.datetime(2024, 1, 1, 14, 59, 59),),
                                  (dt.datetime(2024, 1, 1, 15),)], "ts timestamp")
    assert [r.d for r in days.select(local_day(F.col("ts")).alias("d")).collect()] == \
        [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def _crawls(spark, rows):
    """Crawl rows from (id, place_name, rating, update_time, loaded_at); other fields empty."""
    from queuecast.schemas import CRAWL_SNAPSHOTS
    df = spark.createDataFrame(
        rows, "id long, place_name string, rating double, update_time date, loaded_at timestamp")
    full = spark.createDataFrame([], CRAWL_SNAPSHOTS)
    return full.unionByName(df, allowMissingColumns=True)


def test_rating_history_example(spark):
    snaps = _crawls(spark,
                    [(1, "a", 4.0, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 5)),
                     (1, "a", 4.5, dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 5)),
                     (1, "a", 4.0, dt.date(2024, 1, 8), dt.datetime(2024, 2, 8, 5)),
                     (1, "a", 3.0, dt.date(2024, 1, 8), dt.datetime(2024, 1, 8, 5))])
    got = history.rating_history(snaps).orderBy("changed_at").collect()
    assert [None if r.rating_diff is None else float(r.rating_diff) for r in got] == \
        [None, 0.0, 0.5]


def test_name_change_feed_ignores_form(spark):
    import unicodedata
    nfd = unicodedata.normalize("NFD", "달빛라멘")
    hist = spark.createDataFrame(
        [(1, "달빛라멘", nfd, dt.date(2024, 1, 8)), (1, "Moon  Bar ", "moon bar", dt.date(2024, 1, 15)),
         (1, "달빛라멘", "달빛라멘 본점", dt.date(2024, 1, 22)), (1, None, "x", dt.date(2024, 1, 1)),
         (1, "큰손\u3000국밥", "큰손 국밥", dt.date(2024, 1, 29))],
        "restaurant_id long, prev_name string, new_name string, changed_at date")
    got = history.name_change_feed(hist).collect()
    assert [(r.prev_name, r.new_name) for r in got] == [("달빛라멘", "달빛라멘 본점")]


def test_unseen_category_has_no_one_hot(spark):
    from queuecast.operators.clustering import model_vector
    layout = [{"position": 0, "name": "base_population", "offset": 0.0, "scale": 1.0},
              {"position": 1, "name": "category_한식", "offset": 0.0, "scale": 1.0}]
    df = spark.createDataFrame([(1, 2.0, 0.0, 1, 2, 3, 4, 5, "중식"), (2, 1.0, 0.0, 1, 2, 3, 4, 5, "한식")],
                               "id long, base_population_raw double, quality_score_raw double, "
                               "breakfast int, lunch int, dinner int, late_night int, "
                               "over_night int, level2 string")
    df = df.withColumn("_l", F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in f.items()])
                                       for f in layout]))
    got = {r.id: r.f for r in df.select("id", model_vector("_l").alias("f")).collect()}
    assert got == {1: [2.0, 0.0], 2: [1.0, 1.0]}


def test_lookback_boundaries(spark):
    as_of = dt.datetime(2024, 6, 24, 3, tzinfo=UTC)
    t = dt.datetime(2024, 6, 24, 3)
    runs = spark.createDataFrame(
        [("in", "r1", "failed", t - dt.timedelta(minutes=60), None),
         ("out", "r2", "failed", t - dt.timedelta(minutes=61), None),
         ("null", "r3", "failed", None, None),
         ("future", "r4", "failed", t + dt.timedelta(hours=2), None),
         ("slow", "r5", "running", None, t - dt.timedelta(minutes=30)),
         ("fresh", "r6", "running", None, t - dt.timedelta(minutes=29))],
        "dag_id string, run_id string, state string, logical_date timestamp, start_date timestamp")
    failed = monitoring.failed_runs(runs, as_of).orderBy("position").collect()
    assert [(r.dag_id, r.position) for r in failed] == [("future", 1), ("in", 2)]
    slow = monitoring.long_running_runs(runs, as_of).collect()
    assert [r.dag_id for r in slow] == ["slow"]
    tasks = spark.createDataFrame(
        [("job", "r1", "step", -1, 1, "failed", t - dt.timedelta(minutes=10)),
         ("job", "r1", "step", -1, 2, "up_for_retry", t - dt.timedelta(minutes=5))],
        "dag_id string, run_id string, task_id string, map_index int, try_number int, "
        "state string, start_date timestamp")
    lines = monitoring.alert_lines(monitoring.failed_runs(runs, as_of),
                                   monitoring.failed_tasks(tasks, as_of),
                                   monitoring.long_running_runs(runs, as_of)).collect()
    got = {(r.section, r.line_no, r.line) for r in lines}
    assert ("long_running", 1, "• `slow` (시작: 2024-06-24 11:30:00)") in got
    assert ("failed_tasks", 1, "• `job.step` @ 2024-06-24 11:50:00") in got
    assert ("failed_runs", 2, "• `in` @ 2024-06-24 11:00:00") in got
    assert len(got) == 4


def test_global_position_matches_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).cast("double").alias("score"))
    ours = global_position(df, [F.col("score").desc(), F.col("id").asc()], "pos", partitions=13)
    ref = df.withColumn("pos", F.row_number().over(
        Window.orderBy(F.col("score").desc(), F.col("id").asc())))
    assert sorted(ours.select("id", "pos").collect()) == sorted(ref.select("id", "pos").collect())


def test_weekly_changes(spark):
    cols = places.COMPARED_FIELDS
    schema = "id long, " + ", ".join(
        f"{c} {'double' if c == 'rating' else 'int' if c.endswith('count') else 'string'}"
        for c in cols)
    old = spark.createDataFrame([(1, "a", "c", "x", None, 4.0, 1, 1, "[]", None),
                                 (2, "b", "c", "x", "p", 4.0, 1, 1, "[]", None),
                                 (3, "gone", "c", "x", "p", 4.0, 1, 1, "[]", None)], schema)
    new = spark.createDataFrame([(1, "a", "c", "x", None, 4.0, 1, 1, "[]", None),
                                 (2, "b2", "c", "x", "p", 4.5, 1, 1, "[]", "u"),
                                 (4, "new", "c", "x", "p", 4.0, 1, 1, "[]", None)], schema)
    got = {r.id: (r.change_type, r.changed_fields)
           for r in places.weekly_changes(old, new).collect()}
    assert got == {2: ("changed", ["place_name", "rating", "img_url"]), 3: ("removed", []),
                   4: ("added", [])}
