"""Queries without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import math

import pandas as pd
import pytest
from queuecast.plans import ingest, observations, places
from queuecast.plans.common import load


def _pdf(spark, root, name):
    return load(spark, root, name).toPandas()


def _nullable(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def _rows(pdf, cols):
    return [tuple(_nullable(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def _multiset(rows):
    return collections.Counter(tuple(str(v) for v in r) for r in rows)


def test_observation_validate_matches_python(spark, odd):
    obs = _pdf(spark, odd, "waiting_observations")
    cols = ["id", "waiting", "calculation_timestamp", "ingested_at"]
    rows = _rows(obs, cols)
    copies = collections.Counter(rows)
    by_key = collections.defaultdict(list)
    for r in copies:
        by_key[(r[0], r[2])].append(r)
    expected = []
    for key_rows in by_key.values():
        kept = max(key_rows, key=lambda r: (r[3], r[1] is not None, r[1] or 0))
        for r in key_rows:
            late = r[3] > r[2] + pd.Timedelta(days=1)
            expected += [(*r, "repeat", late)] * (copies[r] - 1)
            reason = ("superseded" if r is not kept else "null_waiting" if r[1] is None
                      else "negative_waiting" if r[1] < 0 else None)
            if reason:
                expected.append((*r, reason, late))
    got = observations.observation_validate(spark, odd).toPandas()
    got_rows = _rows(got, cols + ["reason", "late"])
    assert _multiset(got_rows) == _multiset(expected)


def _valid_profile(text):
    if text is None:
        return False
    try:
        values = json.loads(text)
    except ValueError:
        return False
    return (isinstance(values, list) and len(values) == 24 and all(
        isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
        and 0 <= v <= 100 for v in values))


def test_snapshot_validate_reason_counts(spark, odd):
    snaps = _pdf(spark, odd, "crawl_snapshots")
    cols = list(snaps.columns)
    rows = _rows(snaps, cols)
    copies = collections.Counter(rows)
    idx = {c: i for i, c in enumerate(cols)}
    by_key = collections.defaultdict(list)
    for r in copies:
        by_key[(r[idx["id"]], r[idx["update_time"]])].append(r)
    reasons = collections.Counter()
    for key_rows in by_key.values():
        best = max(r[idx["loaded_at"]] for r in key_rows)
        top = [r for r in key_rows if r[idx["loaded_at"]] == best]
        top_rating = max((r[idx["rating"]] for r in top if r[idx["rating"]] is not None),
                         default=None)
        top = [r for r in top if r[idx["rating"]] == top_rating] if top_rating is not None \
            else top
        name = min(r[idx["place_name"]] for r in top)
        top = [r for r in top if r[idx["place_name"]] == name]
        for r in key_rows:
            reasons["repeat"] += copies[r] - 1
            if r not in top:
                reasons["superseded"] += 1
                continue
            if len(top) > 1:
                reasons["tied"] += 1  # resolved by the remaining columns; checked below
                continue
            h = r[idx["hourly_visit"]]
            valid = _valid_profile(h)
            if (r[idx["rating"]] == 0 and r[idx["review_count"]] == 0
                    and r[idx["blog_count"]] == 0 and valid and all(v == 0 for v in json.loads(h))):
                reasons["failed_fetch"] += 1
            elif not valid:
                reasons["bad_hourly"] += 1
            elif None in (r[idx["rating"]], r[idx["review_count"]], r[idx["blog_count"]]):
                reasons["missing_value"] += 1
    got = collections.Counter(
        r["reason"] for r in observations.snapshot_validate(spark, odd).collect())
    tied = reasons.pop("tied", 0)
    # Each group of tied top rows keeps one row and supersedes the others.
    assert got["repeat"] == reasons["repeat"]
    assert reasons["superseded"] <= got["superseded"] <= reasons["superseded"] + tied
    for reason in ("failed_fetch", "bad_hourly", "missing_value"):
        assert abs(got[reason] - reasons[reason]) <= tied


def test_daily_quantiles_within_rank_bound(spark, sf001):
    got = observations.waiting_quantiles_approx(spark, sf001).toPandas()
    obs = _pdf(spark, sf001, "waiting_observations")
    obs = obs.sort_values(["ingested_at", "waiting"], na_position="first") \
        .drop_duplicates(["id", "calculation_timestamp"], keep="last")
    obs = obs[obs.waiting.notna() & (obs.waiting >= 0)]
    obs["day"] = (obs.calculation_timestamp + pd.Timedelta(hours=9)).dt.date
    groups = {k: sorted(g.waiting.astype(int)) for k, g in obs.groupby(["id", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        values = groups[(r.id, r.snapshot_date)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_distinct_places_within_five_percent(spark, sf001):
    got = {r.district_idx: r.distinct_places
           for r in ingest.district_distinct_places_approx(spark, sf001).collect()}
    exact = collections.defaultdict(set)
    for r in _pdf(spark, sf001, "search_responses").itertuples(index=False):
        try:
            docs = json.loads(r.body)["documents"] if r.body else []
        except (ValueError, TypeError, KeyError):
            continue
        for d in docs or []:
            text = d.get("id") if isinstance(d, dict) else None
            if isinstance(text, str) and text.strip().lstrip("+-").isdigit():
                exact[r.district_idx].add(int(text))
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_model_checks(spark, sf001):
    from queuecast.operators.clustering import ModelCheckFailed, model_checks, \
        require_valid_model
    features = load(spark, sf001, "model_features")
    centroids = load(spark, sf001, "model_centroids")
    assert all(r.passed and r.detail is None for r in model_checks(features, centroids).collect())
    bad_features = features.unionByName(spark.createDataFrame(
        [(40, "mystery", float("nan"), 1.0)], features.schema))
    short = spark.createDataFrame([(7, [0.0, 1.0])], centroids.schema)
    result = {r.check: r.passed for r in model_checks(bad_features,
                                                      centroids.unionByName(short)).collect()}
    assert result == {"positions_contiguous": False, "names_unique": True, "names_known": False,
                      "centers_present": True, "center_lengths": False, "values_finite": False,
                      "clusters_contiguous": False}
    with pytest.raises(ModelCheckFailed):
        require_valid_model(bad_features, centroids)


def _dense(day, features):
    """Scaled vectors of places in id order, one number per model feature."""
    import numpy as np
    from queuecast.operators.clustering import feature_layout, model_vector
    rows = day.withColumn("_layout", feature_layout(features)).select("id", model_vector("_layout").alias("x"))
    layout = features.orderBy("position").collect()
    offset, scale = (np.array([row[name] for row in layout]) for name in ("offset", "scale"))
    return (np.array([row.x for row in rows.orderBy("id").collect()]) - offset) / np.where(scale == 0, 1, scale)


def test_clusters_equal_those_of_dense_vectors(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from queuecast.operators.clustering import FEATURE_SOURCES, assign_clusters
    rng = np.random.default_rng(4)
    names = [*FEATURE_SOURCES, *(f"category_k{i}" for i in range(3000))]
    features = spark.createDataFrame(
        [(i, name, float(rng.normal()) if i < 7 else 0.001, float(rng.choice([0, 0.03, 2])))
         for i, name in enumerate(names)], "position int, name string, offset double, scale double")
    centroids = spark.createDataFrame([(c, rng.normal(size=len(names)).tolist()) for c in range(4)],
                                      "cluster int, center array<double>")
    day = spark.range(60).select("id", F.when(F.col("id") % 7 > 0, F.format_string("k%d", F.col("id") * 53)).alias("level2"), *[
        ((F.col("id") * (i + 3)) % (5 + i)).cast("double").alias(name)
        for i, name in enumerate(FEATURE_SOURCES.values())])
    centres = np.array([row.center for row in centroids.orderBy("cluster").collect()])
    distances = ((_dense(day, features)[:, None] - centres) ** 2).sum(axis=2)
    found = assign_clusters(day, features, centroids).orderBy("id").collect()
    assert [row.cluster for row in found] == distances.argmin(axis=1).tolist()
    assert np.allclose([row.distance for row in found], distances.min(axis=1))


def test_cluster_fit_is_a_lloyd_fixed_point(spark, sf001):
    import numpy as np
    from queuecast.operators.clustering import assign_clusters
    from queuecast.operators.model_fit import fit_clusters
    day = places.day_places(spark, sf001)
    model = fit_clusters(day, k=5)
    centres = {r.cluster: np.array(r.center) for r in model.centroids.collect()}
    sizes = {r.cluster: r.size for r in model.sizes.collect()}
    x = _dense(day, model.features)
    ids = sorted(centres)
    d = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    assign = np.array([r.cluster for r in assign_clusters(day, model.features, model.centroids).orderBy("id").collect()])
    assert (assign == np.array(ids)[d.argmin(axis=1)]).all()
    assert len(centres) == 5 and all(sizes[c] > 0 for c in ids)
    for c in ids:
        assert sizes[c] == int((assign == c).sum())
        assert np.allclose(x[assign == c].mean(axis=0), centres[c], atol=1e-6)
    assert math.isclose(model.wcss, float(d.min(axis=1).sum()), rel_tol=1e-9)


def test_cluster_fit_takes_many_categories(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from queuecast.operators.clustering import FEATURE_SOURCES
    from queuecast.operators.model_fit import fit_clusters
    n, kinds = 24_000, 21_000
    made_up = spark.range(n).select("id", F.format_string("k%05d", F.col("id") % kinds).alias("level2"), *[
        ((F.col("id") * (i + 3)) % (11 + i)).cast("double").alias(name)
        for i, name in enumerate(FEATURE_SOURCES.values())])
    model = fit_clusters(made_up, k=3, seeds=(1,))
    offset, scale = np.array([(r.offset, r.scale) for r in model.features.orderBy("position").collect()]).T
    rows = model.sizes.orderBy("cluster").collect()
    centres, ids = np.array([r.center for r in rows]), np.arange(n)
    numbers = np.stack([(ids * (i + 3)) % (11 + i) for i in range(7)], axis=1)
    assert len(scale) == 7 + kinds
    assert np.allclose(offset[:7], numbers.mean(axis=0)) and np.allclose(scale[:7], numbers.std(axis=0))
    numbers, kind = (numbers - offset[:7]) / scale[:7], 7 + ids % kinds
    absent, step = -offset / scale, 1 / scale[kind]  # scaled value of an absent category, and the rise to 1
    apart = np.stack([((numbers - c[:7]) ** 2).sum(axis=1) + ((absent - c)[7:] ** 2).sum()
                      + 2 * step * (absent - c)[kind] + step ** 2 for c in centres], axis=1)
    nearest = apart.argmin(axis=1)
    for c, row in enumerate(rows):
        mine = nearest == c
        assert row.size == mine.sum() > 0
        share = np.bincount(kind[mine], minlength=7 + kinds)[7:] / mine.sum()
        assert np.allclose(numbers[mine].mean(axis=0), centres[c, :7], atol=1e-6)
        assert np.allclose((share - offset[7:]) / scale[7:], centres[c, 7:], atol=1e-6)


def _hsv_pixel(b, g, r):
    v, m = max(b, g, r), min(b, g, r)
    s = 0 if v == 0 else math.floor(255 * (v - m) / v + 0.5)
    if v == m:
        hue = 0.0
    elif v == r:
        hue = (60 * (g - b) / (v - m)) % 360
    elif v == g:
        hue = 120 + 60 * (b - r) / (v - m)
    else:
        hue = 240 + 60 * (r - g) / (v - m)
    return math.floor(hue / 2 + 0.5) % 180, s, v


def _python_profile(height, width, channels, data):
    values = []
    for i in range(24):
        x = int((i + 0.5) * width / 24)
        top = None
        for y in range(height):
            o = (y * width + x) * channels
            h, s, v = _hsv_pixel(data[o], data[o + 1], data[o + 2])
            if 90 <= h <= 250 and 40 <= s <= 180 and 40 <= v <= 255:
                top = y
                break
        if top is None:
            values.append(None)
        else:
            pct = decimal.Decimal(repr((height - top) / height * 100))
            values.append(float(pct.quantize(decimal.Decimal("0.1"), decimal.ROUND_HALF_UP)))
    return values


def _python_fill(values):
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        before = [k for k in known if k <= i]
        after = [k for k in known if k >= i]
        if v is not None or not known:
            out.append(v)
        elif not before:
            out.append(values[after[0]])
        elif not after:
            out.append(values[before[-1]])
        else:
            a, b = before[-1], after[0]
            out.append(values[a] + (values[b] - values[a]) * (i - a) / (b - a))
    return out


def test_chart_profiles_match_pixel_rules(spark, sf0001):
    charts = _pdf(spark, sf0001, "chart_images")
    expected = {r.fetch_id: _python_profile(r.height, r.width, r.n_channels, bytes(r.data))
                for r in charts.itertuples(index=False)}
    got = collections.defaultdict(dict)
    for r in ingest.chart_hourly_profile(spark, sf0001).collect():
        got[r.fetch_id][r.hour] = r.value
    assert set(got) == set(expected)
    for fid, values in expected.items():
        assert [got[fid][h] for h in range(24)] == values
    filled = collections.defaultdict(dict)
    for r in ingest.hourly_gap_fill(spark, sf0001).collect():
        filled[r.fetch_id][r.hour] = (r.value, r.filled)
    for fid, values in expected.items():
        want = _python_fill(values)
        for h in range(24):
            value, was_filled = filled[fid][h]
            assert was_filled == (values[h] is None)
            assert (value is None and want[h] is None) or math.isclose(value, want[h],
                                                                       rel_tol=1e-12)


def _python_kept_pages(responses):
    """Kept pages per query by the paging rules, from raw reply rows."""
    by_query = collections.defaultdict(list)
    for r in responses.itertuples(index=False):
        try:
            body = json.loads(r.body) if r.body else None
        except ValueError:
            body = None
        docs = body.get("documents") if isinstance(body, dict) else None
        docs = docs if isinstance(docs, list) else None
        meta = body.get("meta") if isinstance(body, dict) else None
        is_end = isinstance(meta, dict) and meta.get("is_end") is True
        by_query[(r.run_id, r.district_idx, r.category_idx)].append((r.page, docs, is_end))
    kept = {}
    for key, pages in by_query.items():
        out = []
        for page, docs, is_end in sorted(pages, key=lambda p: p[0]):
            if not docs:
                break
            out.append(docs)
            if is_end:
                break
        kept[key] = out
    return kept


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_coverage_gaps_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    responses = _pdf(spark, root, "search_responses")
    expected = set()
    for key, pages in _python_kept_pages(responses).items():
        docs = [d for page in pages for d in page]
        restaurants = sum(1 for d in docs if isinstance(d, dict)
                          and d.get("category_group_code") == "FD6"
                          and str(d.get("id", "")).strip().lstrip("+-").isdigit())
        if restaurants == 0:
            expected.add((*key, len(pages), len(docs)))
    got = {(r.run_id, r.district_idx, r.category_idx, r.kept_pages, r.documents)
           for r in ingest.search_coverage_gaps(spark, root).collect()}
    assert got == expected
