"""Calendar buckets and wall-clock conversion for UTC event times.

Event times are ``timestamp_ntz`` values holding UTC wall-clock time. All
bucketing stays in dates and NTZ timestamps so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone the marts report local time in unless told otherwise.
DEFAULT_TZ = "Australia/Sydney"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts) -> Column:
    return F.to_date(_col(ts))


def week_start(ts) -> Column:
    """Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts) -> Column:
    """First day of the month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def local_time(ts, tz) -> Column:
    """UTC wall-clock ``ts`` as wall-clock time in ``tz`` (DST applied).

    ``tz`` is a zone name or a column of zone names; the result is
    ``timestamp_ntz``.
    """
    tz_col = F.lit(tz) if isinstance(tz, str) else _col(tz)
    return F.convert_timezone(F.lit("UTC"), tz_col, _col(ts))


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(ts) -> Column:
    """UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``).

    Exact whatever the session time zone (it goes through epoch
    microseconds). Needed where Spark requires an instant, such as a
    streaming watermark.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts)))


def utc_wall_clock(instant) -> Column:
    """Inverse of :func:`utc_instant`: an instant as UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch_ntz())
