"""Popularity, queue and recommendation formulas as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of blog posts against reviews in the popularity base.
BLOG_WEIGHT = 0.7
# Visitors per unit of popularity at the busiest hour.
VISITOR_SCALE = 2.5
# Share of visitors queueing: BASE + PEAK * ratio^2.
QUEUE_BASE_SHARE = 0.2
QUEUE_PEAK_SHARE = 0.8
# Half-saturation constants of the score norms x / (x + k).
QUALITY_HALF = 10.0
VISITORS_HALF = 20.0
WAITING_HALF = 10.0
# (quality, visitors, waiting) weights; waiting is subtracted.
SCORE_WEIGHTS = {
    "rec_quality": (0.6, 0.2, 0.2),
    "rec_balanced": (0.4, 0.35, 0.25),
    "rec_convenience": (0.3, 0.2, 0.5),
}


def round_half_away(x: Column, scale: int, precision: int) -> Column:
    """Round to ``scale`` places, half away from zero, as decimal(precision, scale)."""
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def base_population(review_count: Column, blog_count: Column) -> Column:
    """ln(1 + reviews) + 0.7 ln(1 + blog posts); NULL counts count as 0."""
    reviews = F.coalesce(review_count.cast("double"), F.lit(0.0))
    blogs = F.coalesce(blog_count.cast("double"), F.lit(0.0))
    return F.log1p(reviews) + F.lit(BLOG_WEIGHT) * F.log1p(blogs)


def quality_score(base: Column, rating: Column) -> Column:
    """Popularity times rating; a NULL rating counts as 0."""
    return base * F.coalesce(rating.cast("double"), F.lit(0.0))


def min_max_ratio(value: Column, lo: Column, hi: Column) -> Column:
    """(v - lo) / max(hi - lo, 1): 0 for a constant column."""
    return (value - lo) / F.greatest(hi - lo, F.lit(1)).cast("double")


def current_visitors(base: Column, ratio: Column) -> Column:
    return base.cast("double") * F.lit(VISITOR_SCALE) * ratio


def expected_waiting(visitors: Column, ratio: Column) -> Column:
    """0 below one visitor, else visitors * (0.2 + 0.8 ratio^2)."""
    return F.when(visitors < 1, F.lit(0.0)).otherwise(
        visitors * (F.lit(QUEUE_BASE_SHARE) + F.lit(QUEUE_PEAK_SHARE) * ratio * ratio))


def _unit_interval(hex8: Column) -> Column:
    return (F.conv(hex8, 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0 ** 32)


def keyed_normal(seed: int, key: Column, epoch: int) -> Column:
    """A standard normal draw fixed by (seed, key, epoch) via Box-Muller on MD5 bits.

    The draw depends only on the row's own key, so results do not change with
    partitioning or row order, unlike ``randn``.
    """
    digest = F.md5(F.concat_ws("-", F.lit(str(seed)), key.cast("string"), F.lit(str(epoch))))
    u1 = _unit_interval(F.substring(digest, 1, 8))
    u2 = _unit_interval(F.substring(digest, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def noisy_waiting(expected: Column, visitors: Column, z: Column) -> Column:
    """trunc(expected + 0.5 expected z), clamped to [0, trunc(visitors)]."""
    raw = (expected + F.lit(0.5) * expected * z).cast("long")
    cap = visitors.cast("long")
    return F.least(F.greatest(raw, F.lit(0)), cap).cast("int")


def saturating_norm(x: Column | str, half: float) -> Column:
    """x / (x + k), 0 when the denominator is 0. ``x`` is a column or a column name."""
    if isinstance(x, str):
        return F.expr(f"coalesce(try_divide(CAST({x} AS DOUBLE), CAST({x} AS DOUBLE) + {half}D),"
                      f" 0.0D)")
    return F.coalesce(F.try_divide(x.cast("double"), x.cast("double") + F.lit(half)),
                      F.lit(0.0))


def weighted_score(quality_norm: Column | str, visitors_norm: Column | str,
                   waiting_norm: Column | str, weights: tuple[float, float, float]) -> Column:
    """a * quality + b * visitors - c * waiting; columns or column names."""
    a, b, c = weights
    if all(isinstance(x, str) for x in (quality_norm, visitors_norm, waiting_norm)):
        return F.expr(f"{a}D * {quality_norm} + {b}D * {visitors_norm} - {c}D * {waiting_norm}")
    return F.lit(a) * quality_norm + F.lit(b) * visitors_norm - F.lit(c) * waiting_norm
