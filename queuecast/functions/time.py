"""Business-clock helpers: instants are UTC, the business clock is Seoul (UTC+9).

The session time zone must be UTC (see ``queuecast.session.use_utc``).
Seoul has kept UTC+9 without daylight saving since 1988.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Asia/Seoul"
BUSINESS_OFFSET = dt.timedelta(hours=9)
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse a parameter instant; naive values and strings mean UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def business_hour(as_of: str | dt.datetime) -> int:
    """Hour of day of ``as_of`` on the Seoul clock."""
    return (as_utc(as_of) + BUSINESS_OFFSET).hour


def epoch_seconds(as_of: str | dt.datetime) -> int:
    return int(as_utc(as_of).timestamp())


def ts_literal(as_of: str | dt.datetime) -> Column:
    """A timestamp literal for the instant ``as_of``."""
    return F.lit(as_utc(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def local_ts(ts: Column) -> Column:
    """Seoul wall-clock time of a UTC instant."""
    return F.from_utc_timestamp(ts, BUSINESS_TZ)


def local_day(ts: Column) -> Column:
    """Seoul calendar day of an instant: 2024-01-01 15:00 UTC is 2024-01-02."""
    return F.to_date(local_ts(ts))


def local_hour(ts: Column) -> Column:
    """Seoul hour of day (0..23) of an instant."""
    return F.hour(local_ts(ts))


def local_midnight(day: Column) -> Column:
    """The UTC instant at which Seoul calendar day ``day`` starts."""
    return F.to_utc_timestamp(day.cast("timestamp"), BUSINESS_TZ)


def format_local_time(ts: Column) -> Column:
    """Seoul time to the second; NULL prints as '-'."""
    return F.coalesce(F.date_format(local_ts(ts), LOCAL_TIME_FORMAT), F.lit("-"))


def utc_text(ts: Column) -> Column:
    """UTC instant as text with microseconds, the form used in surrogate keys."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
