"""The 24-hour visitor profile: parsing, widening and day-part sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = 24

# Day parts as inclusive Seoul hour lists. Hour 16 belongs to none and hour 21
# to both dinner and late_night; the model was fitted with these sums.
DAYPARTS = {
    "breakfast": [6, 7, 8, 9, 10],
    "lunch": [11, 12, 13, 14, 15],
    "dinner": [17, 18, 19, 20, 21],
    "late_night": [21, 22, 23, 0, 1],
    "over_night": [2, 3, 4, 5],
}


# A JSON number, and a JSON list of exactly one number per hour.
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
PROFILE_TEXT = rf"^\s*\[\s*{NUMBER}(?:\s*,\s*{NUMBER}){{{HOURS - 1}}}\s*\]\s*$"


def zero_profile() -> Column:
    return F.array_repeat(F.lit(0.0), HOURS)


def profile_is_valid(text: Column) -> Column:
    """True when ``text`` is a JSON array of exactly 24 finite numbers in [0, 100]."""
    arr = F.from_json(text, "array<double>")
    shaped = text.rlike(PROFILE_TEXT)
    in_range = F.forall(
        arr, lambda v: v.isNotNull() & ~F.isnan(v) & (v >= 0.0) & (v <= 100.0))
    return F.coalesce(shaped & (F.size(arr) == HOURS) & in_range, F.lit(False))


def parse_profile(text: Column) -> Column:
    """Parsed visitor list, or 24 zeros when the text is malformed in any way."""
    return F.when(profile_is_valid(text), F.from_json(text, "array<double>")) \
        .otherwise(zero_profile())


def hour_columns(profile: Column | str) -> list[Column]:
    """time0..time23 as 16-bit integers, truncating decimals toward zero.

    Given a column name, each hour is one SQL expression (one JVM call).
    """
    if isinstance(profile, str):
        return [F.expr(f"CAST(get(`{profile}`, {h}) AS SMALLINT) AS time{h}")
                for h in range(HOURS)]
    return [F.get(profile, h).cast("smallint").alias(f"time{h}") for h in range(HOURS)]


def daypart_sums(prefix: str = "time") -> list[Column]:
    """Integer sums of the widened hour columns per day part."""
    return [F.expr(" + ".join(f"CAST({prefix}{h} AS INT)" for h in hours) + f" AS {name}")
            for name, hours in DAYPARTS.items()]
